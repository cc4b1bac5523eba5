"""Running totals of events and transactions per chain and event type, kept current by streams.

Two streaming queries read the same decoded event stream:

* a streaming aggregation counts events per (chain, type); each micro-batch
  emits the types it changed, which replace their rows in the events table;
* ``dropDuplicates`` on (chain, type, transaction) keeps the keys seen so far
  in Spark's state store and emits only keys never seen before; each
  micro-batch adds the count of its new keys per (chain, type) to the
  transactions table.

Both use the state store for what they must remember, so a micro-batch costs
time in proportion to its own size, not to everything streamed before it.
Exact distinct counts over an unbounded stream need every key seen; that key
set lives in the state store (on disk with the RocksDB provider), never in a
single task's memory. The report joins the two small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainlog.streaming.state import add_batch, apply_batch, latest_version

KEY = ["chain_id", "type"]


def _writer(df: DataFrame, fn, checkpoint: str, mode: str, trigger: dict | None):
    w = df.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    return (w.trigger(**trigger) if trigger else w).start()


def start_event_type_counts(
    events: DataFrame, result_path: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Start both queries over a stream of decoded events; results go below ``result_path``."""
    events_path = f"{result_path}/events"
    tx_path = f"{result_path}/transactions"

    per_type = events.groupBy(*KEY).agg(F.count(F.lit(1)).alias("events"))

    def merge_events(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select(*KEY, F.col("events").cast("bigint").alias("events")).persist()
        try:
            apply_batch(events_path, batch_id, changes, KEY)
        finally:
            changes.unpersist()

    first_seen = events.select(*KEY, F.lower("transaction_hash").alias("transaction_hash")).dropDuplicates()

    def add_transactions(batch: DataFrame, batch_id: int) -> None:
        add_batch(tx_path, batch_id, batch.groupBy(*KEY).agg(F.count(F.lit(1)).alias("transactions")), KEY)

    return [
        _writer(per_type, merge_events, f"{checkpoint}/events", "update", trigger),
        _writer(first_seen, add_transactions, f"{checkpoint}/transactions", "append", trigger),
    ]


def event_type_counts_table(spark: SparkSession, result_path: str) -> DataFrame:
    """The current totals: one row per (chain, type) with events and distinct transactions."""
    events = latest_version(spark, f"{result_path}/events")
    txs = latest_version(spark, f"{result_path}/transactions")
    if events is None:
        return spark.createDataFrame([], "chain_id bigint, type string, events bigint, transactions bigint")
    if txs is None:
        return events.select(*KEY, "events", F.lit(0).cast("bigint").alias("transactions"))
    return events.join(txs, KEY, "left").select(
        *KEY, "events", F.coalesce(F.col("transactions"), F.lit(0)).cast("bigint").alias("transactions")
    )
