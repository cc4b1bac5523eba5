"""Publishing transaction messages to an append-only sink table, at most once per block range.

The sink is a Parquet folder holding one sub-folder per publishing run. Next to
each payload it keeps the payload's digest. The replay check reads keys,
blocks and digests only, which are a small part of the sink: the columns are
stored apart and the block range is pushed into the scan. New messages are
those that neither the sink nor, when given, the record of earlier send
attempts holds for the same block range, so replaying a range adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlog import catalog
from chainlog.operators.messages import payload_of, to_messages
from chainlog.sources.tables import path_exists

KEY = ["chain_id", "transaction_hash"]


class ConflictingMessageError(RuntimeError):
    """A message key reappeared in the same block with a different payload."""


# One publishing run's folder; a sink holds one ``run=`` folder per run.
RUN_SCHEMA = (
    "chain_id bigint, block_number bigint, first_log_index bigint, transaction_hash string, "
    "subject string, message_id string, payload string"
)
# What the replay check reads of a sink.
_SENT_SCHEMA = "chain_id bigint, transaction_hash string, block_number bigint, payload_digest binary"


def _digest(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def sent_before(spark: SparkSession, sink_path: str, start: int, end: int) -> DataFrame:
    """Key, block and payload digest of the messages that a sink holds for blocks ``start..end``."""
    sink = spark.read.schema(_SENT_SCHEMA).parquet(sink_path)
    return sink.where(F.col("block_number").between(start, end)).select(*KEY, "block_number", "payload_digest")


def _check_unchanged(records: DataFrame, earlier: DataFrame) -> None:
    """Fail if a record of ``earlier`` has another payload now; renders only the records found there."""
    again = records.join(earlier, [*KEY, "block_number"])
    bad = again.where(_digest(payload_of(again)) != F.col("payload_digest")).select(*KEY, "block_number").limit(5).collect()
    if bad:
        raise ConflictingMessageError(f"messages changed after publishing: {bad}")


def publish_messages(
    transactions: DataFrame,
    sink_path: str,
    start: int,
    end: int,
    prefix: str = catalog.DEFAULT_SUBJECT_PREFIX,
    sent: DataFrame | None = None,
) -> DataFrame:
    """Append the messages of records in blocks ``start..end`` not yet sent for that range.

    Returns the appended rows, read back from the files just written.
    Raises :class:`ConflictingMessageError` when the sink already holds the
    same (chain, hash) in the same block with a different payload.

    Each run's files are sorted by block inside, so the Parquet statistics of
    their row groups let the replay check of a later run skip everything
    outside its block range. Payloads and message ids are computed for the new
    messages only; when the range was published before, also the payloads of
    the messages to compare.
    """
    spark = transactions.sparkSession
    in_range = F.col("block_number").between(start, end)
    new = transactions.where(in_range)
    if path_exists(spark, sink_path):
        earlier = sent_before(spark, sink_path, start, end)
        if not earlier.isEmpty():
            _check_unchanged(new, earlier)
            new = new.join(earlier, KEY, "left_anti")
    if sent is not None:
        new = new.join(sent.where(in_range), KEY, "left_anti")
    run = f"{sink_path.rstrip('/')}/run={uuid.uuid4().hex}"
    messages = to_messages(new, prefix).withColumn("payload_digest", _digest(F.col("payload")))
    messages.sortWithinPartitions("block_number").write.mode("error").parquet(run)
    return spark.read.schema(RUN_SCHEMA).parquet(run)
