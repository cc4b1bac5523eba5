"""Raw logs from recorded answers of chain nodes, one row per request for a range of blocks.

An answer counts only as a whole: it came in time with status 200, its body is
complete JSON without an error, and every entry of its result is a log object.
Otherwise the range counts as unanswered, whatever else the body holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlog.catalog import LOG_COLUMNS
from chainlog.sources.rpc_json import log_fields, log_problem


def read_replies(replies: DataFrame) -> DataFrame:
    """``replies`` without ``body``, with ``good`` and ``logs``: the result's JSON log objects, null unless good."""
    body = F.col("_v")
    logs = F.try_variant_get(body, "$.result", "array<variant>")
    error = F.schema_of_variant(F.try_variant_get(body, "$.error", "variant"))
    good = (
        (F.col("status") == 200)
        & (F.coalesce(error, F.lit("VOID")) == "VOID")
        & F.forall(logs, lambda log: log_problem(log).isNull())
    )
    return (
        replies.withColumn("_v", F.try_parse_json("body"))
        .withColumn("good", F.coalesce(good, F.lit(False)))
        .withColumn("logs", F.when(F.col("good"), logs))
        .drop("_v", "body")
    )


def good_replies(replies: DataFrame) -> DataFrame:
    """The replies that answer their request, with their ``logs``."""
    return read_replies(replies.where(F.col("status") == 200)).where("good").drop("good")


def reply_logs(good: DataFrame, *keep: str) -> DataFrame:
    """One typed raw log per entry of the good replies' results, repeats included; ``keep`` names columns to carry along."""
    return good.select("chain_id", *keep, F.explode("logs").alias("_log")).select(
        "chain_id", *log_fields(F.col("_log")), *keep
    )


def fetch_logs(
    replies: DataFrame, chain_id: int | None = None, start: int | None = None, end: int | None = None
) -> DataFrame:
    """The raw logs of a block interval (default: all chains and blocks), each range from its earliest good reply.

    A range read again after a restart therefore counts once. Logs without a
    block number stay as long as their range meets the interval.
    """
    if chain_id is not None:
        replies = replies.where(F.col("chain_id") == chain_id)
    if start is not None:
        replies = replies.where(F.col("to_block") >= start)
    if end is not None:
        replies = replies.where(F.col("from_block") <= end)
    of_range = Window.partitionBy("chain_id", "from_block", "to_block").orderBy("received_at", "reply_id")
    first = good_replies(replies).withColumn("_n", F.row_number().over(of_range)).where("_n = 1")
    logs = reply_logs(first).select(*LOG_COLUMNS)
    block = F.col("block_number")
    if start is not None:
        logs = logs.where(block.isNull() | (block >= start))
    if end is not None:
        logs = logs.where(block.isNull() | (block <= end))
    return logs
