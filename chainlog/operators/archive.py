"""One clean archive of logs that were stored by several loaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlog.catalog import LOG_COLUMNS
from chainlog.operators.filters import drop_incomplete

POSITION = ["chain_id", "block_number", "log_index"]


def archived_logs(logs: DataFrame) -> DataFrame:
    """Every complete log once, with ``copies`` and ``contested``.

    ``copies`` is how often a log was stored, and ``contested`` whether another log has
    the same chain, block and log index: a chain holds one log per position. Both are found
    among the logs of a position, so the logs are brought together by position, once.
    """
    together = drop_incomplete(logs).repartition(*POSITION)
    distinct = together.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    here = F.count(F.lit(1)).over(Window.partitionBy(*POSITION))
    return distinct.withColumn("contested", here > 1)


def quarantined(logs: DataFrame, unreadable: DataFrame) -> DataFrame:
    """Logs that lack their block, log index or transaction, and unreadable lines, each with a ``reason``."""
    missing = [F.when(F.col(c).isNull(), F.lit(f"no_{c}")) for c in ("block_number", "log_index", "transaction_hash")]
    reason = F.coalesce(*missing)
    incomplete = logs.where(reason.isNotNull()).select(reason.alias("reason"), *LOG_COLUMNS)
    lines = unreadable.select("reason", "chain_id", "line_id", "log_json")
    return incomplete.unionByName(lines, allowMissingColumns=True)
