"""Named jobs over a deployment folder: delivery, backlog and reader progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlog import catalog
from chainlog.operators import audit, cursor, delivery, repair
from chainlog.operators.decode import watched_events
from chainlog.plans.config import watched_contract
from chainlog.session import materialize, new_run_dir
from chainlog.sources.cursors import write_cursor
from chainlog.sources.replies import read_replies
from chainlog.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def dedup_messages(
    spark: SparkSession, folder: str, window: str = catalog.DEFAULT_DUPLICATE_WINDOW
) -> DataFrame:
    """Send attempts kept by the stream's duplicate window (first send, then one per window)."""
    return delivery.dedup_messages(_t(spark, folder, "publish_attempts"), window)


def retain_messages(
    spark: SparkSession, folder: str, as_of=None, max_age: str = catalog.DEFAULT_MAX_AGE
) -> DataFrame:
    """Write the sink anew without the sends past the retention age at a given time (default: the latest send)."""
    kept = delivery.retain_messages(_t(spark, folder, "publish_attempts"), as_of, max_age)
    return materialize(kept, "retained-messages")


def pending_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages sent and never acknowledged, with their earliest attempt and chain position."""
    return delivery.pending_messages(_t(spark, folder, "publish_attempts"), _t(spark, folder, "delivery_acks"))


def pending_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """Undelivered messages counted per recorded block range, with the oldest first attempt."""
    pending = delivery.pending_messages(
        _t(spark, folder, "publish_attempts"), _t(spark, folder, "delivery_acks"), with_position=False
    )
    return cursor.pending_by_range(_t(spark, folder, "block_ranges"), pending)


def commit_cursor(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Per chain, the new cursor: end of the last read range before any undelivered message.

    The cursors that moved are committed to the workspace's cursor table, one row per chain.
    """
    pending = delivery.pending_messages(
        _t(spark, folder, "publish_attempts"), _t(spark, folder, "delivery_acks"), with_position=False
    )
    stored = _t(spark, folder, "reader_cursors")
    new = materialize(cursor.commit_cursor(_t(spark, folder, "block_ranges"), pending, stored), "new-cursors")
    workspace = workspace or new_run_dir(spark, "cursors")
    for row in new.where("moved").collect():
        write_cursor(spark, workspace, row.chain_id, row.last_block, stored)
    return new


def resume_logs(
    spark: SparkSession,
    folder: str,
    chain_id: int = catalog.DEFAULT_CHAIN_ID,
    initial_block: int | None = None,
) -> DataFrame:
    """Logs of one chain not yet processed: from the stored cursor plus one, else the start block."""
    if initial_block is None:
        initial_block = watched_contract(spark, folder)[2]
    return cursor.resume_logs(
        _t(spark, folder, "chain_logs"), _t(spark, folder, "reader_cursors"), chain_id, initial_block
    )


def chain_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per cursor: known chain head, processed block, lag in blocks and whether caught up."""
    return cursor.chain_lag(
        _t(spark, folder, "reader_cursors"), _t(spark, folder, "chain_heads"), _t(spark, folder, "chain_logs")
    )


def reader_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain: ranges read, blocks covered, gaps and overlaps, and the latest read."""
    return cursor.reader_progress(_t(spark, folder, "block_ranges"))


def ack_latency_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and hour of first send: messages, acknowledged, repeats, p50 and p95 latency."""
    return delivery.ack_latency_by_hour(_t(spark, folder, "publish_attempts"), _t(spark, folder, "delivery_acks"))


def find_unread_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of blocks up to each chain's head that no reader and no answered node request has read."""
    return cursor.find_unread_blocks(
        _t(spark, folder, "block_ranges"),
        read_replies(_t(spark, folder, "node_replies")),
        _t(spark, folder, "chain_heads"),
        _t(spark, folder, "watched_contracts"),
        _t(spark, folder, "reader_cursors"),
    )


def audit_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction of the watched contracts against what was sent and acknowledged."""
    return audit.audit_delivery(
        watched_events(_t(spark, folder, "chain_logs"), _t(spark, folder, "watched_contracts")),
        _t(spark, folder, "block_ranges"),
        _t(spark, folder, "publish_attempts"),
        _t(spark, folder, "delivery_acks"),
    )


def repair_delivery(
    spark: SparkSession, folder: str, prefix: str = catalog.DEFAULT_SUBJECT_PREFIX, workspace: str | None = None
) -> DataFrame:
    """Send every message again that the audit finds missing, unacknowledged or with a wrong header; then move the cursors."""
    workspace = workspace or new_run_dir(spark, "repair")
    events = watched_events(_t(spark, folder, "chain_logs"), _t(spark, folder, "watched_contracts"))
    sent = repair.repair_delivery(events, audit_delivery(spark, folder), f"{workspace}/messages", prefix)
    # With everything sent, no message holds a cursor back any more.
    nothing = sent.select("chain_id", "block_number").limit(0)
    stored = _t(spark, folder, "reader_cursors")
    for row in cursor.commit_cursor(_t(spark, folder, "block_ranges"), nothing, stored).where("moved").collect():
        write_cursor(spark, workspace, row.chain_id, row.last_block, stored)
    return sent
