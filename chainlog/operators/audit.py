"""End-to-end audit: what the logs hold against what was sent and acknowledged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlog.operators.cursor import distinct_ranges, ranges_holding

KEY = ["chain_id", "transaction_hash"]


def audit_delivery(events: DataFrame, ranges: DataFrame, attempts: DataFrame, acks: DataFrame) -> DataFrame:
    """One row per transaction with events or attempts, and what became of its message.

    ``status`` is 'unexpected' (sent without any event), 'delivered',
    'unacknowledged', 'unread' (never sent, and its block is in no range the
    reader has read) or 'missing' (never sent although its block was read).
    ``header_matches`` tells whether the first attempt named the block and log
    index of the first event.
    """
    folded = F.lower("transaction_hash").alias("transaction_hash")
    found = events.groupBy("chain_id", folded).agg(
        F.count(F.lit(1)).alias("events"), F.min(F.struct("block_number", "log_index")).alias("_event")
    )
    sent = attempts.groupBy("chain_id", folded).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.struct("published_at", "attempt_id", "block_number", "first_log_index")).alias("_attempt"),
    )
    acked = acks.select("chain_id", folded).distinct().withColumn("_acked", F.lit(True))
    both = found.join(sent, KEY, "full").join(acked, KEY, "left").select(
        *KEY,
        F.coalesce("_event.block_number", "_attempt.block_number").alias("block_number"),
        F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        (
            (F.col("_attempt.block_number") == F.col("_event.block_number"))
            & (F.col("_attempt.first_log_index") == F.col("_event.log_index"))
        ).alias("header_matches"),
        "_acked",
    )
    unsent = both.where("attempts = 0").select("chain_id", "block_number").distinct()
    read = ranges_holding(distinct_ranges(ranges), unsent).select("chain_id", "block_number").distinct()
    status = (
        F.when(F.col("events") == 0, "unexpected")
        .when((F.col("attempts") > 0) & F.col("_acked"), "delivered")
        .when(F.col("attempts") > 0, "unacknowledged")
        .when(F.col("_read").isNull(), "unread")
        .otherwise("missing")
    )
    return both.join(read.withColumn("_read", F.lit(True)), ["chain_id", "block_number"], "left").select(
        *KEY, "block_number", "events", "attempts", "header_matches", status.alias("status")
    )
