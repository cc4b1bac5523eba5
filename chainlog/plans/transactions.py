"""Named jobs over a deployment folder: transaction records, their order and their messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlog import catalog
from chainlog.operators import messages, transactions
from chainlog.plans.decoding import decoded_events
from chainlog.session import materialize


def transaction_records(
    spark: SparkSession,
    folder: str,
    chain_id: int = catalog.DEFAULT_CHAIN_ID,
    contract: str | None = None,
) -> DataFrame:
    """Transaction records of one contract (events grouped per transaction, in chain order)."""
    return transactions.group_transactions(decoded_events(spark, folder, chain_id, contract))


def group_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction records of the default contract: events in chain order, header of the earliest."""
    return transaction_records(spark, folder)


def transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction of the default contract: header and event count, without the event list."""
    return transactions.transaction_summary(decoded_events(spark, folder))


def _stored_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded events as a written table, for jobs that read them several times: the logs are decoded once."""
    return materialize(decoded_events(spark, folder), "events")


def order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded events with their position inside their block."""
    return transactions.order_events(_stored_events(spark, folder))


def order_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Publication order of transactions: position in the block and in the chain."""
    return transactions.order_transactions(transactions.transaction_summary(decoded_events(spark, folder)))


def flatten_events(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row per event of each transaction record, computed without building the records."""
    return transactions.flatten_decoded_events(_stored_events(spark, folder))


def type_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive event-type pairs inside transactions, computed without building the records."""
    return transactions.decoded_type_transitions(_stored_events(spark, folder))


def range_summary(
    spark: SparkSession,
    folder: str,
    chain_id: int = catalog.DEFAULT_CHAIN_ID,
    start: int | None = None,
    head: int | None = None,
    size: int = catalog.DEFAULT_BATCH_BLOCKS,
) -> DataFrame:
    """Transactions per fixed-size range; start and head default to the records' block span."""
    summary = transactions.transaction_summary(decoded_events(spark, folder, chain_id))
    if start is None or head is None:
        lo, hi = summary.agg(F.min("block_number"), F.max("block_number")).first()
        start = lo if start is None else start
        head = hi if head is None else head
    if start is None or head is None:
        return spark.createDataFrame(
            [], "chain_id bigint, start_block bigint, end_block bigint, tx_count bigint"
        )
    return transactions.range_summary(summary, chain_id, start, head, size)


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The compact JSON message document of every transaction record."""
    return messages.encode_messages(transaction_records(spark, folder))


def message_subjects(
    spark: SparkSession, folder: str, prefix: str = catalog.DEFAULT_SUBJECT_PREFIX
) -> DataFrame:
    """The routing subject of every transaction message."""
    return messages.message_subjects(
        transactions.transaction_summary(decoded_events(spark, folder)), prefix
    )


def message_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The Keccak-256 idempotency key of every transaction message."""
    return messages.message_ids(transactions.transaction_summary(decoded_events(spark, folder)))


def payload_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Message payload sizes per chain: count, bytes and the largest message."""
    return messages.payload_size_stats(encode_messages(spark, folder))


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction records read back from their encoded payloads."""
    return messages.decode_messages(encode_messages(spark, folder))
