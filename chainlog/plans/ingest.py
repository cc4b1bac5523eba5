"""The ingest runs: raw logs of one contract to published, deduplicated transaction messages.

A run over blocks ``start..end`` of one chain

1. quarantines the logs that do not decode, with their reason, unless an
   earlier run did; logs without a block belong to no range, so every run
   looks at them;
2. decodes the rest, groups them into transaction records and appends the
   messages not yet sent for that block range to the message sink;
3. records every fixed-size block range it covered, empty ones included, that
   is not on record yet;
4. only then advances the chain's durable cursor, so a run that dies before
   the end leaves the cursor where it was and a rerun repeats the range,
   which adds nothing twice. A run that starts past logs nobody has read
   leaves the cursor before them.

All outputs live under one workspace folder: ``messages/``, ``quarantine/``,
``ranges/`` and ``cursors/`` (a versioned table, one committed version per run).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlog import catalog
from chainlog.operators import cursor as cursor_ops
from chainlog.operators import decode, delivery, transactions
from chainlog.operators.filters import normalized_address
from chainlog.operators.publish import publish_messages
from chainlog.plans.config import default_contract, latest_head, validated_contract
from chainlog.session import new_run_dir
from chainlog.sources.cursors import read_cursors, write_cursor
from chainlog.sources.tables import path_exists, read_table


def ingest_block_range(
    logs: DataFrame,
    workspace: str,
    chain_id: int,
    contract: str,
    start: int,
    end: int,
    prefix: str = catalog.DEFAULT_SUBJECT_PREFIX,
    sent: DataFrame | None = None,
    cursors: DataFrame | None = None,
) -> DataFrame:
    """One ingest run over ``start..end``; returns the messages it appended."""
    spark = logs.sparkSession
    in_range = F.col("block_number").between(start, end) | F.col("block_number").isNull()
    classified = decode.classify_logs(logs.where(in_range), chain_id, contract).persist()
    try:
        rejected = classified.where(F.col("reason").isNotNull())
        quarantine = f"{workspace}/quarantine"
        if path_exists(spark, quarantine):
            # Equal rejected logs are counted, so a log stored twice stays in quarantine twice.
            rejected = rejected.exceptAll(spark.read.schema(rejected.schema).parquet(quarantine).where(in_range))
        rejected.write.mode("append").parquet(quarantine)

        events = decode.decode_classified(classified).where(F.col("block_number").between(start, end))
        records = transactions.group_transactions(events)
        appended = publish_messages(records, f"{workspace}/messages", start, end, prefix, sent)

        summary = transactions.transaction_summary(events)
        ranges = transactions.range_summary(summary, chain_id, start, end, catalog.DEFAULT_BATCH_BLOCKS)
        if path_exists(spark, f"{workspace}/ranges"):
            read = spark.read.schema(ranges.schema).parquet(f"{workspace}/ranges")
            ranges = ranges.join(read, ["chain_id", "start_block", "end_block"], "left_anti")
        ranges.write.mode("append").parquet(f"{workspace}/ranges")
    finally:
        classified.unpersist()

    if start <= end and _continues_cursor(logs, read_cursors(spark, workspace, cursors), chain_id, start):
        write_cursor(spark, workspace, chain_id, end, cursors)
    return appended


def _continues_cursor(logs: DataFrame, cursors: DataFrame | None, chain_id: int, start: int) -> bool:
    """Whether no log lies between the chain's cursor and ``start``."""
    last = None
    if cursors is not None:
        last = cursors.where(F.col("chain_id") == chain_id).agg(F.max("last_block")).first()[0]
    if last is None or start <= last + 1:
        return True
    return logs.where((F.col("chain_id") == chain_id) & F.col("block_number").between(last + 1, start - 1)).isEmpty()


def _chain_span(logs: DataFrame, chain_id: int) -> tuple[int | None, int | None]:
    return tuple(
        logs.where(F.col("chain_id") == chain_id).agg(F.min("block_number"), F.max("block_number")).first()
    )


def ingest_logs_batch(
    spark: SparkSession,
    folder: str,
    chain_id: int = catalog.DEFAULT_CHAIN_ID,
    contract: str | None = None,
    prefix: str = catalog.DEFAULT_SUBJECT_PREFIX,
    start: int | None = None,
    end: int | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Batch ingest of the stored logs over a block range (default: the chain's whole span).

    Messages already recorded as sent in ``publish_attempts`` for the range
    are not sent again.
    """
    logs = read_table(spark, folder, "chain_logs")
    contract = validated_contract(spark, folder, contract)
    lo, hi = _chain_span(logs, chain_id)
    start = lo if start is None else start
    end = hi if end is None else end
    workspace = workspace or new_run_dir(spark, "ingest")
    if start is None or end is None:
        return spark.createDataFrame([], _MESSAGE_SCHEMA)
    return ingest_block_range(
        logs,
        workspace,
        chain_id,
        contract,
        start,
        end,
        prefix,
        sent=read_table(spark, folder, "publish_attempts"),
        cursors=read_table(spark, folder, "reader_cursors"),
    )


_MESSAGE_SCHEMA = (
    "chain_id bigint, block_number bigint, first_log_index bigint, transaction_hash string, "
    "subject string, message_id string, payload string"
)


def resume_ingest(
    spark: SparkSession,
    folder: str,
    chain_id: int = catalog.DEFAULT_CHAIN_ID,
    contract: str | None = None,
    prefix: str = catalog.DEFAULT_SUBJECT_PREFIX,
    workspace: str | None = None,
) -> DataFrame:
    """Start-up run: from the stored cursor (or the contract's start block) up to the chain head.

    The cursor table is validated before any log is read; the run fails,
    writing nothing, when it has cursors only for other chains or when there
    is no cursor and no usable start block.
    """
    contract = validated_contract(spark, folder, contract)
    watched = read_table(spark, folder, "watched_contracts")
    row = (
        watched.where(
            (F.col("chain_id") == chain_id) & (normalized_address(F.col("address")) == normalized_address(contract))
        )
        .agg(F.min("start_block"))
        .first()
    )
    initial = row[0] if row else None
    cursors = read_table(spark, folder, "reader_cursors")
    start = cursor_ops.resume_start(cursors, chain_id, initial, foreign_cursors_fail=False)
    head = latest_head(spark, folder, chain_id)
    if head is None:
        raise ValueError(f"no chain head observed for chain {chain_id}")
    logs = read_table(spark, folder, "chain_logs")
    workspace = workspace or new_run_dir(spark, "resume")
    return ingest_block_range(
        logs,
        workspace,
        chain_id,
        contract,
        start,
        head,
        prefix,
        sent=read_table(spark, folder, "publish_attempts"),
        cursors=cursors,
    )


def publish_new_messages(
    spark: SparkSession,
    folder: str,
    chain_id: int = catalog.DEFAULT_CHAIN_ID,
    contract: str | None = None,
    prefix: str = catalog.DEFAULT_SUBJECT_PREFIX,
    start: int | None = None,
    end: int | None = None,
    sink: str | None = None,
) -> DataFrame:
    """Append the messages of the default contract's records not yet sent for the block range.

    The record of earlier sends (``publish_attempts``) counts as the sink's
    existing content; new rows go to ``sink`` (a fresh folder by default).
    """
    contract = contract or default_contract(spark, folder)
    events = decode.decode_events(read_table(spark, folder, "chain_logs"), chain_id, contract)
    records = transactions.group_transactions(events)
    if start is None or end is None:
        headers = transactions.transaction_summary(events)
        lo, hi = headers.agg(F.min("block_number"), F.max("block_number")).first()
        start = lo if start is None else start
        end = hi if end is None else end
    if start is None or end is None:
        return spark.createDataFrame([], _MESSAGE_SCHEMA)
    sink = sink or f"{new_run_dir(spark, 'publish')}/messages"
    return publish_messages(
        records, sink, start, end, prefix, sent=read_table(spark, folder, "publish_attempts")
    )


def merge_delivery_state(
    spark: SparkSession, folder: str, state_path: str | None = None
) -> DataFrame:
    """Merge the stored attempts and acknowledgements into a delivery-state table; return it."""
    state_path = state_path or f"{new_run_dir(spark, 'delivery-state')}/state"
    return delivery.merge_delivery_state(
        state_path, read_table(spark, folder, "publish_attempts"), read_table(spark, folder, "delivery_acks")
    )
