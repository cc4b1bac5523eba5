"""Rows stored in blocks of bounded size that later answers come to, so that the rows themselves are not shuffled again."""

from __future__ import annotations

from uuid import uuid4

from pyspark import TaskContext
from pyspark.sql import DataFrame

from chainlog.session import new_run_dir


class BlockNumbers:
    """Numbers for the rows of a task: a new one whenever the rows of the last have reached a size. Tasks share none."""

    def __init__(self, block_bytes: int):
        self._most, self._filled = block_bytes, 0
        self._block = TaskContext.get().partitionId() << 32

    def next(self, size: int) -> int:
        """The block of the next row, which takes ``size`` bytes. A row larger than a block comes alone."""
        if self._filled and self._filled + size > self._most:
            self._block, self._filled = self._block + 1, 0
        self._filled += size
        return self._block


def store_blocks(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the work folder in buckets by their column ``block``, for grouping by it without a shuffle."""
    spark = rows.sparkSession
    table, n_buckets = f"{name}_{uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = rows.write.option("path", new_run_dir(spark, name)).option("compression", "zstd")
    writer.bucketBy(n_buckets, "block").saveAsTable(table)
    stored = spark.table(table)
    stored.schema  # resolves the files, so that the name is not needed any more
    spark.sql(f"DROP TABLE {table}")  # the files stay, as the table only names their folder
    return stored
