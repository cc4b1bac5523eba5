"""The durable reader cursor of a workspace: a small versioned table, one row per chain.

Each update writes a complete new version and commits it last, so a reader
sees either the old or the new cursor, never half of one. A chain's cursor
never moves back: an update to a lower block is ignored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlog.sources.tables import latest_committed, version_path, write_version


def read_cursors(spark: SparkSession, workspace: str, initial: DataFrame | None = None) -> DataFrame | None:
    """The latest committed cursor table of a workspace, else ``initial``."""
    version = latest_committed(spark, f"{workspace}/cursors")
    return initial if version is None else spark.read.parquet(version_path(f"{workspace}/cursors", version))


def write_cursor(
    spark: SparkSession, workspace: str, chain_id: int, last_block: int, initial: DataFrame | None
) -> None:
    """Commit a new cursor version; the chain's cursor never moves back."""
    table = f"{workspace}/cursors"
    previous = read_cursors(spark, workspace, initial)
    now = dt.datetime.now(dt.timezone.utc)
    mine = spark.createDataFrame(
        [(chain_id, last_block, now)], "chain_id bigint, last_block bigint, updated_at timestamp"
    )
    if previous is not None:
        stored = previous.where(F.col("chain_id") == chain_id).agg(F.max("last_block")).first()[0]
        if stored is not None and stored >= last_block:
            return
        mine = previous.where(F.col("chain_id") != chain_id).select(
            "chain_id", "last_block", "updated_at"
        ).unionByName(mine)
    write_version(mine.coalesce(1), table)
