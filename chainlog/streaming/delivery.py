"""Delivery rules applied to streams of send attempts and acknowledgements.

``dedup_stream`` applies the stream's duplicate window to attempts as they
arrive. The rule is sequential per message id (a repeat is dropped when it
comes less than one window after the last accepted send), so each
micro-batch runs the same vectorised fold as the batch job, with the state it
needs from earlier batches supplied as data: for every message accepted
within the last window, one anchor row holding its last accepted send. The
anchors are sorted in front of the batch's attempts of the same message, so
the fold continues exactly where the previous batch stopped. After the batch
the state keeps only messages whose last accepted send is less than one
window plus the allowed lateness behind the newest send: any later attempt of
the others is accepted anyway. State is therefore bounded by the messages sent
within one window, not by the history of the stream. Output and state of
batch ``n`` are written as version ``n`` and committed together, so a
replayed batch rewrites the same rows and a committed one is skipped.

``start_pending_backlog`` keeps the undelivered backlog: attempts and
acknowledgements are one unioned stream, aggregated per message (earliest
attempt, whether acknowledged); each micro-batch replaces the rows of the
messages it touched in a small backlog table, removing acknowledged ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainlog import catalog
from chainlog.operators.delivery import ATTEMPT_COLUMNS, MESSAGE_KEY, accept_in_window, interval_micros
from chainlog.session import ship_package
from chainlog.sources.tables import commit_version, is_committed, latest_committed, path_exists, version_path
from chainlog.streaming.state import apply_batch

_FOLD_SCHEMA = (
    "attempt_id bigint, chain_id bigint, transaction_hash string, block_number bigint, "
    "first_log_index bigint, published_at timestamp, _t bigint, _anchor boolean"
)
_STATE_SCHEMA = "chain_id bigint, transaction_hash string, _t bigint"


def _fold_with_anchors(rows: DataFrame, window_us: int) -> DataFrame:
    """Accepted rows (anchors included) of attempts plus anchors, folded per message."""
    ordered = rows.repartition(*MESSAGE_KEY).sortWithinPartitions(
        *MESSAGE_KEY, F.col("_anchor").desc(), "_t", "attempt_id"
    )

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None
        for pdf in batches:
            keys = (pdf["chain_id"].astype(str) + ":" + pdf["transaction_hash"].astype(str)).to_numpy()
            keep, state = accept_in_window(keys, pdf["_t"].to_numpy(np.int64), window_us, state)
            yield pdf.loc[keep]

    return ordered.mapInPandas(fold, _FOLD_SCHEMA)


def dedup_batch(
    batch: DataFrame,
    batch_id: int,
    sink: str,
    state_path: str,
    window: str = catalog.DEFAULT_DUPLICATE_WINDOW,
    lateness: str = "10 minutes",
) -> None:
    """Apply the duplicate window to one micro-batch of attempts, continuing from the stored state."""
    spark = batch.sparkSession
    ship_package(spark)
    target = batch_id + 1
    if is_committed(spark, state_path, target):
        return
    earlier = latest_committed(spark, state_path, below=target)
    window_us, lateness_us = interval_micros(window), interval_micros(lateness)
    rows = batch.select(*ATTEMPT_COLUMNS, F.unix_micros("published_at").alias("_t"), F.lit(False).alias("_anchor"))
    clock = None
    if earlier is not None:
        previous = version_path(state_path, earlier)
        anchors = spark.read.schema(_STATE_SCHEMA).parquet(f"{previous}/state")
        clock = spark.read.parquet(f"{previous}/clock").first()[0]
        # Anchor ids are never read, but a null among them would turn the column to floats and alter large ids.
        rows = rows.unionByName(
            anchors.select(
                F.lit(0).cast("bigint").alias("attempt_id"),
                "chain_id",
                "transaction_hash",
                F.lit(0).cast("bigint").alias("block_number"),
                F.lit(0).cast("bigint").alias("first_log_index"),
                F.lit(None).cast("timestamp").alias("published_at"),
                "_t",
                F.lit(True).alias("_anchor"),
            )
        )
    accepted = _fold_with_anchors(rows, window_us).persist()
    try:
        newest = batch.agg(F.max(F.unix_micros("published_at"))).first()[0]
        known = [v for v in (clock, newest) if v is not None]
        clock = max(known) if known else None
        out = accepted.where(~F.col("_anchor")).select(*ATTEMPT_COLUMNS).withColumn("_batch", F.lit(batch_id))
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(sink)
        state = accepted.groupBy(*MESSAGE_KEY).agg(F.max("_t").alias("_t"))
        if clock is not None:
            state = state.where(F.col("_t") + F.lit(window_us) > F.lit(clock - lateness_us))
        target_path = version_path(state_path, target)
        state.write.mode("overwrite").parquet(f"{target_path}/state")
        spark.createDataFrame([(clock,)], "clock bigint").write.mode("overwrite").parquet(f"{target_path}/clock")
        commit_version(spark, state_path, target)
    finally:
        accepted.unpersist()


def dedup_stream(
    attempts: DataFrame,
    sink: str,
    checkpoint: str,
    window: str = catalog.DEFAULT_DUPLICATE_WINDOW,
    lateness: str = "10 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write the accepted attempts of a stream to ``sink`` (one partition per micro-batch).

    Offsets are checkpointed by Spark under ``checkpoint``; the fold's state
    lives beside them in ``{checkpoint}/dedup_state``.
    """
    state_path = f"{checkpoint.rstrip('/')}/dedup_state"

    def run(batch: DataFrame, batch_id: int) -> None:
        dedup_batch(batch, batch_id, sink, state_path, window, lateness)

    writer = attempts.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def accepted_attempts(spark: SparkSession, sink: str) -> DataFrame:
    """The attempts accepted so far by a ``dedup_stream`` sink."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], ", ".join(_FOLD_SCHEMA.split(", ")[:6]))
    schema = ", ".join(_FOLD_SCHEMA.split(", ")[:6])
    return spark.read.schema(schema + ", _batch bigint").parquet(sink).select(*ATTEMPT_COLUMNS)


def start_pending_backlog(
    attempts: DataFrame, acks: DataFrame, backlog_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``backlog_path`` holding every message sent and never acknowledged.

    Rows of the backlog: chain_id, transaction_hash, block_number,
    first_log_index, first_attempt_at (of the message's earliest attempt,
    ties by attempt id).
    """
    sends = attempts.select(
        *MESSAGE_KEY,
        F.struct("published_at", "attempt_id", "block_number", "first_log_index").alias("_attempt"),
        F.lit(False).alias("_ack"),
    )
    receipts = acks.select(
        *MESSAGE_KEY,
        F.lit(None).cast(sends.schema["_attempt"].dataType).alias("_attempt"),
        F.lit(True).alias("_ack"),
    )
    per_message = sends.unionByName(receipts).groupBy(*MESSAGE_KEY).agg(
        F.min("_attempt").alias("_first"), F.max("_ack").alias("_acked")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select(
            *MESSAGE_KEY,
            F.col("_first.block_number").alias("block_number"),
            F.col("_first.first_log_index").alias("first_log_index"),
            F.col("_first.published_at").alias("first_attempt_at"),
            (F.col("_acked") | F.col("_first").isNull()).alias("_gone"),
        ).persist()
        try:
            apply_batch(backlog_path, batch_id, changes, MESSAGE_KEY, deleted="_gone")
        finally:
            changes.unpersist()

    writer = per_message.writeStream.outputMode("update").foreachBatch(merge).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(**trigger) if trigger else writer).start()
