"""Named streaming jobs over a deployment folder.

Each job starts its stream over the stored tables with an ``availableNow``
trigger (take everything present, in micro-batches, then stop), waits for it,
and returns the stream's result table as a batch DataFrame. Outputs and
checkpoints go to a fresh folder below the session's work folder. The same
library functions run unchanged with a processing-time trigger to follow
tables that keep growing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlog import catalog
from chainlog.operators import decode
from chainlog.plans.config import default_contract, validated_contract
from chainlog.session import new_run_dir
from chainlog.sources.tables import read_table
from chainlog.streaming import counts, delivery, ingest, logs, node_ingest, replies
from chainlog.streaming.sources import stored_table_stream
from chainlog.streaming.state import latest_version

ONCE = {"availableNow": True}


def _finish(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stream_decode_events(
    spark: SparkSession,
    folder: str,
    chain_id: int = catalog.DEFAULT_CHAIN_ID,
    contract: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Decode the log stream into the typed event table."""
    contract = contract or default_contract(spark, folder)
    run = new_run_dir(spark, "stream-decode")
    source = stored_table_stream(spark, folder, "chain_logs", max_files_per_trigger)
    _finish(logs.stream_decode_events(source, f"{run}/events", f"{run}/_checkpoint", chain_id, contract, ONCE))
    return spark.read.parquet(f"{run}/events")


def stream_reject_quarantine(
    spark: SparkSession,
    folder: str,
    chain_id: int = catalog.DEFAULT_CHAIN_ID,
    contract: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Route rejected logs of the log stream, with their reason, to a quarantine table."""
    contract = contract or default_contract(spark, folder)
    run = new_run_dir(spark, "stream-quarantine")
    source = stored_table_stream(spark, folder, "chain_logs", max_files_per_trigger)
    _finish(
        logs.stream_reject_quarantine(source, f"{run}/quarantine", f"{run}/_checkpoint", chain_id, contract, ONCE)
    )
    return spark.read.parquet(f"{run}/quarantine")


def stream_logs(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the log table up to each chain's latest observed head, normalised."""
    run = new_run_dir(spark, "stream-logs")
    heads = lambda: logs.latest_heads(read_table(spark, folder, "chain_heads"))
    source = stored_table_stream(spark, folder, "chain_logs", max_files_per_trigger)
    _finish(logs.stream_logs(source, heads, run, f"{run}/_checkpoint", ONCE))
    return logs.followed_logs(spark, run, heads())


def _first_requests(spark: SparkSession, folder: str) -> DataFrame:
    requests = read_table(spark, folder, "node_replies")
    return requests.groupBy("chain_id").agg(F.min("from_block").alias("start_block"))


def follow_node_logs(
    spark: SparkSession, folder: str, starts: DataFrame | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Follow the recorded node replies up to each chain's head, from ``starts`` or the first block asked for."""
    run = new_run_dir(spark, "follow-node")
    heads = lambda: read_table(spark, folder, "chain_heads").select("chain_id", "head_block")
    starts = starts or _first_requests(spark, folder)
    source = stored_table_stream(spark, folder, "node_replies", max_files_per_trigger)
    _finish(replies.follow_node_logs(source, starts, heads, run, f"{run}/_checkpoint", ONCE))
    return replies.followed_node_logs(spark, run, heads())


def ingest_from_node(
    spark: SparkSession,
    folder: str,
    starts: DataFrame | None = None,
    prefix: str = catalog.DEFAULT_SUBJECT_PREFIX,
    workspace: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """From the recorded node replies of all chains to one message per transaction, with cursors and quarantine."""
    return node_ingest.ingest_from_node(
        stored_table_stream(spark, folder, "node_replies", max_files_per_trigger),
        starts or _first_requests(spark, folder),
        lambda: read_table(spark, folder, "chain_heads").select("chain_id", "head_block"),
        workspace or new_run_dir(spark, "node-ingest"),
        read_table(spark, folder, "reader_cursors"),
        prefix,
    )


def stream_event_type_counts(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running events and distinct transactions per chain and type over every watched contract."""
    run = new_run_dir(spark, "stream-type-counts")
    source = stored_table_stream(spark, folder, "chain_logs", max_files_per_trigger)
    events = decode.watched_events(source, read_table(spark, folder, "watched_contracts"))
    _finish(*counts.start_event_type_counts(events, f"{run}/counts", f"{run}/_checkpoint", ONCE))
    return counts.event_type_counts_table(spark, f"{run}/counts")


def stream_logs_per_window(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Logs, incomplete logs and distinct blocks per chain and ten-minute ingestion window."""
    run = new_run_dir(spark, "stream-windows")
    source = stored_table_stream(spark, folder, "chain_logs", max_files_per_trigger)
    _finish(*logs.stream_logs_per_window(source, f"{run}/windows", f"{run}/_checkpoint", trigger=ONCE))
    return logs.logs_per_window(spark, f"{run}/windows")


def dedup_stream(
    spark: SparkSession,
    folder: str,
    window: str = catalog.DEFAULT_DUPLICATE_WINDOW,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The duplicate window applied to the attempts stream; returns the accepted attempts."""
    run = new_run_dir(spark, "stream-dedup")
    source = stored_table_stream(spark, folder, "publish_attempts", max_files_per_trigger)
    _finish(delivery.dedup_stream(source, f"{run}/accepted", f"{run}/_checkpoint", window, trigger=ONCE))
    return delivery.accepted_attempts(spark, f"{run}/accepted")


def stream_pending_backlog(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The undelivered backlog kept current from the attempts and acknowledgement streams."""
    run = new_run_dir(spark, "stream-backlog")
    attempts = stored_table_stream(spark, folder, "publish_attempts", max_files_per_trigger)
    acks = stored_table_stream(spark, folder, "delivery_acks", max_files_per_trigger)
    _finish(delivery.start_pending_backlog(attempts, acks, f"{run}/backlog", f"{run}/_checkpoint", ONCE))
    table = latest_version(spark, f"{run}/backlog")
    if table is None:
        return spark.createDataFrame(
            [],
            "chain_id bigint, transaction_hash string, block_number bigint, first_log_index bigint, "
            "first_attempt_at timestamp",
        )
    return table


def ingest_logs_stream(
    spark: SparkSession,
    folder: str,
    chain_id: int = catalog.DEFAULT_CHAIN_ID,
    contract: str | None = None,
    prefix: str = catalog.DEFAULT_SUBJECT_PREFIX,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Continuous ingest of the log stream; returns the message sink's latest version of each message."""
    contract = validated_contract(spark, folder, contract)
    run = new_run_dir(spark, "stream-ingest")
    source = stored_table_stream(spark, folder, "chain_logs", max_files_per_trigger)
    _finish(*ingest.start_ingest_stream(source, run, f"{run}/_checkpoint", chain_id, contract, prefix, ONCE))
    return ingest.current_messages(spark, run)


__all__ = [
    "stream_decode_events",
    "stream_reject_quarantine",
    "stream_logs",
    "follow_node_logs",
    "ingest_from_node",
    "stream_event_type_counts",
    "stream_logs_per_window",
    "dedup_stream",
    "stream_pending_backlog",
    "ingest_logs_stream",
]
