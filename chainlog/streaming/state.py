"""Small keyed result tables kept current by streaming micro-batches.

A micro-batch that changes some keys of a result table writes a new version
of the table: the previous version without those keys, plus their new rows.
Version ``n + 1`` is the result after batch ``n``. It is written in full and
then marked committed, and readers only look at committed versions, so a
batch that dies half-way leaves nothing visible. A batch that is run again
after a restart (Spark replays the last uncommitted batch with the same id)
finds its version already committed and does nothing, so every batch is
applied exactly once.

This suits result tables whose size is bounded by the number of keys that
matter (chains, event types, windows, undelivered messages), not by the
volume of data streamed through them.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlog.sources.tables import commit_version, is_committed, latest_committed, version_path


def latest_version(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The latest committed version of a result table, or None before the first batch."""
    version = latest_committed(spark, table_path)
    return None if version is None else spark.read.parquet(version_path(table_path, version))


def join_keys(left: DataFrame, right: DataFrame, key: list[str], how: str) -> DataFrame:
    """``left`` joined with ``right`` on ``key``, where null equals null; the key columns are those of ``left``."""
    renamed = right.withColumnsRenamed({c: f"_key_{c}" for c in key})
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in key))
    return left.join(renamed, same, how).drop(*(f"_key_{c}" for c in key))


def apply_batch(
    table_path: str,
    batch_id: int,
    changes: DataFrame,
    key: list[str],
    deleted: str | None = None,
) -> bool:
    """Replace the rows of ``key`` values present in ``changes``; False if the batch was applied before.

    ``changes`` holds the new row of every changed key. With ``deleted``
    naming a boolean column of ``changes``, keys where it is true are removed
    from the table instead. The written table holds only the columns of
    ``changes`` (minus ``deleted``).
    """
    spark = changes.sparkSession
    target = batch_id + 1
    if is_committed(spark, table_path, target):
        return False
    earlier = latest_committed(spark, table_path, below=target)
    columns = [c for c in changes.columns if c != deleted]
    kept = changes.where(~F.col(deleted)) if deleted else changes
    kept = kept.select(*columns)
    if earlier is not None:
        previous = spark.read.parquet(version_path(table_path, earlier))
        unchanged = join_keys(previous, changes.select(*key).distinct(), key, "left_anti")
        table = unchanged.select(*columns).unionByName(kept)
    else:
        table = kept
    table.write.mode("overwrite").parquet(version_path(table_path, target))
    commit_version(spark, table_path, target)
    return True


def add_batch(table_path: str, batch_id: int, added: DataFrame, key: list[str]) -> bool:
    """Add the numbers in ``added``, one row per key, to the totals of a result table; False if they were added before."""
    previous = latest_version(added.sparkSession, table_path)
    if previous is not None:
        totals = previous.select(*key, *(F.col(c).alias(f"_old_{c}") for c in added.columns if c not in key))
        added = join_keys(added, totals, key, "left").select(
            *key, *((F.col(c) + F.coalesce(f"_old_{c}", F.lit(0))).alias(c) for c in added.columns if c not in key)
        )
    changes = added.persist()
    try:
        return apply_batch(table_path, batch_id, changes, key)
    finally:
        changes.unpersist()
