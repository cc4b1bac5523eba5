"""Operational reports over stored logs and decoded events.

Every report is a grouped aggregation that Spark runs partially on the map
side before a single exchange on the report's key, so a hot caller, contract
or block never sends all of its rows through one task; only partial counts
cross the network. Spark plans a distinct count by grouping on the key and the
counted value first, so those spread over all tasks too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlog.functions import hexcols
from chainlog.functions.timecols import utc_day, utc_hour
from chainlog.functions.topk import top_k
from chainlog.operators.filters import normalized_address
from chainlog.sources.logs import normalize_logs


def reject_summary(classified: DataFrame) -> DataFrame:
    """Rejected logs per (chain, contract, reason), with their share of the contract's logs.

    ``classified`` holds the logs of watched contracts with ``contract_id`` and
    ``reason`` (null when the log decodes). foreign_address cannot occur there.
    """
    per_reason = classified.groupBy("chain_id", "contract_id", "reason").agg(
        F.count(F.lit(1)).alias("rejected")
    )
    total = F.sum("rejected").over(Window.partitionBy("chain_id", "contract_id"))
    return (
        per_reason.withColumn("_total", total)
        .where(F.col("reason").isNotNull() & (F.col("reason") != F.lit("foreign_address")))
        .select(
            "chain_id",
            "contract_id",
            "reason",
            F.col("rejected").cast("bigint").alias("rejected"),
            (F.col("rejected") / F.col("_total")).cast("double").alias("share"),
        )
    )


def event_type_counts(events: DataFrame) -> DataFrame:
    """Events, distinct transactions and distinct callers per (chain, contract, type)."""
    return events.groupBy("chain_id", "contract_id", "type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("transaction_hash").alias("transactions"),
        F.count_distinct("caller").alias("callers"),
    )


def caller_activity(events: DataFrame) -> DataFrame:
    """Per caller: events, transactions, types used, first and last block, most frequent type.

    The most frequent type is ``mode`` with ties going to the smallest name;
    its state is one counter per event type (at most 19).
    """
    return events.groupBy("chain_id", "caller").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("transaction_hash").alias("transactions"),
        F.count_distinct("type").alias("types"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
        F.mode("type", deterministic=True).alias("top_type"),
    )


def top_callers(events: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest callers per chain by events (ties by caller), with their share of the chain."""
    per_caller = events.groupBy("chain_id", "caller").agg(F.count(F.lit(1)).alias("events"))
    totals = per_caller.groupBy("chain_id").agg(F.sum("events").alias("_chain_events"))
    ranked = top_k(
        per_caller,
        ["chain_id"],
        [F.col("events").desc(), F.col("caller").asc()],
        k,
        salt_cols=["caller"],
    )
    # One row per chain: adaptive execution broadcasts it once its measured size is known.
    return ranked.join(totals, "chain_id").select(
        "chain_id",
        "rank",
        "caller",
        "events",
        (F.col("events") / F.col("_chain_events")).cast("double").alias("share"),
    )


def block_activity(classified: DataFrame) -> DataFrame:
    """Per block of one contract: logs, accepted events, rejects, transactions, largest transaction.

    Rows are first reduced to one per (block, accepted transaction), so the
    per-block step sees transaction counts rather than logs.
    """
    accepted = F.col("reason").isNull()
    per_tx = (
        classified.where(F.col("block_number").isNotNull())
        .select(
            "chain_id",
            "block_number",
            accepted.alias("_ok"),
            F.when(accepted, F.lower("transaction_hash")).alias("_tx"),
        )
        .groupBy("chain_id", "block_number", "_tx")
        .agg(
            F.count(F.lit(1)).alias("_logs"),
            F.sum(F.col("_ok").cast("long")).alias("_events"),
        )
    )
    return per_tx.groupBy("chain_id", "block_number").agg(
        F.sum("_logs").cast("bigint").alias("logs"),
        F.sum("_events").cast("bigint").alias("events"),
        (F.sum("_logs") - F.sum("_events")).cast("bigint").alias("rejected"),
        F.count("_tx").cast("bigint").alias("transactions"),
        F.coalesce(F.max(F.when(F.col("_tx").isNotNull(), F.col("_events"))), F.lit(0))
        .cast("bigint")
        .alias("max_events_per_tx"),
    )


def repeated_logs(logs: DataFrame) -> DataFrame:
    """Logs stored more than once after case folding, with copy count and ingestion span."""
    norm = normalize_logs(logs, keep=("ingested_at",))
    keys = ["chain_id", "address", "topics", "data", "block_number", "log_index", "transaction_hash"]
    grouped = norm.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        "chain_id",
        "block_number",
        "log_index",
        "transaction_hash",
        "address",
        "copies",
        "first_ingested_at",
        "last_ingested_at",
    )


def split_transactions(events: DataFrame) -> DataFrame:
    """Transactions whose events span two or more blocks; the message uses the lowest."""
    per_block = events.groupBy("chain_id", "transaction_hash", "block_number").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_tx = per_block.groupBy("chain_id", "transaction_hash").agg(
        F.array_sort(F.collect_list("block_number")).alias("blocks"),
        F.sum("_n").cast("bigint").alias("events"),
    )
    return per_tx.where(F.size("blocks") >= 2).select(
        "chain_id",
        "transaction_hash",
        "blocks",
        F.col("blocks")[0].alias("message_block"),
        "events",
    )


def cross_chain_hashes(logs: DataFrame) -> DataFrame:
    """Transaction hashes (case-folded) seen on two or more chains."""
    per_chain = (
        logs.where(F.col("transaction_hash").isNotNull())
        .select(F.lower("transaction_hash").alias("transaction_hash"), "chain_id")
        .groupBy("transaction_hash", "chain_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_hash = per_chain.groupBy("transaction_hash").agg(
        F.array_sort(F.collect_list("chain_id")).alias("chains"),
        F.sum("_n").cast("bigint").alias("logs"),
    )
    return per_hash.where(F.size("chains") >= 2)


def contract_daily_activity(classified: DataFrame) -> DataFrame:
    """Per watched contract and UTC day: logs, events, rejects, transactions, callers."""
    accepted = F.col("reason").isNull()
    caller = hexcols.address_of_word(F.lower(F.get(F.col("topics"), 1)))
    rows = classified.select(
        "contract_id",
        utc_day("ingested_at").alias("day"),
        accepted.cast("long").alias("_ok"),
        F.when(accepted, F.lower("transaction_hash")).alias("_tx"),
        F.when(accepted, caller).alias("_caller"),
    )
    return rows.groupBy("contract_id", "day").agg(
        F.count(F.lit(1)).alias("logs"),
        F.sum("_ok").cast("bigint").alias("events"),
        (F.count(F.lit(1)) - F.sum("_ok")).cast("bigint").alias("rejected"),
        F.count_distinct("_tx").alias("transactions"),
        F.count_distinct("_caller").alias("callers"),
    )


def late_log_report(logs: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Logs stored more than ``late_after_seconds`` after the first log of their block, per UTC hour.

    The first ingestion time of each block is a grouped minimum (combined
    map-side) joined back to the logs on (chain, block). A block with a very
    large number of logs is a skewed join key, which adaptive execution splits
    across tasks, rather than one window partition in one task.
    """
    rows = logs.where(F.col("block_number").isNotNull()).select(
        "chain_id", "block_number", F.unix_micros("ingested_at").alias("_us")
    )
    first = rows.groupBy("chain_id", "block_number").agg(F.min("_us").alias("_first_us"))
    late = (
        rows.join(first, ["chain_id", "block_number"])
        .withColumn("_delay_us", F.col("_us") - F.col("_first_us"))
        .where(F.col("_delay_us") > F.lit(late_after_seconds * 1_000_000))
    )
    return late.groupBy("chain_id", utc_hour(F.timestamp_micros("_us")).alias("hour")).agg(
        F.count(F.lit(1)).alias("late_logs"),
        F.count_distinct("block_number").alias("late_blocks"),
        F.floor(F.max("_delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
    )


def normalize_watched_contracts(watched: DataFrame) -> DataFrame:
    """The watched-contract configuration, normalised, with the first problem of each invalid row."""
    norm = watched.select(
        "contract_id",
        "chain_id",
        normalized_address(F.col("address")).alias("address_norm"),
        "start_block",
    )
    dup = F.count(F.lit(1)).over(Window.partitionBy("chain_id", "address_norm")) > 1
    problem = (
        F.when(~F.coalesce(F.col("address_norm").rlike(hexcols.ADDRESS_PATTERN), F.lit(False)), "bad_address")
        .when(F.col("address_norm") == F.lit("0x" + "0" * 40), "zero_address")
        .when(~F.coalesce(F.col("start_block") > 0, F.lit(False)), "bad_start_block")
        .when(dup, "duplicate")
    )
    return norm.withColumn("problem", problem).select(
        "contract_id",
        "chain_id",
        "address_norm",
        "start_block",
        F.col("problem").isNull().alias("valid"),
        "problem",
    )


def require_valid_contracts(normalized: DataFrame) -> None:
    """Fail the run when any watched contract is invalid (the table is a few rows)."""
    bad = normalized.where(~F.col("valid")).select("contract_id", "problem").limit(100).collect()
    if bad:
        detail = ", ".join(f"{r.contract_id}: {r.problem}" for r in bad)
        raise ValueError(f"invalid watched contracts: {detail}")
