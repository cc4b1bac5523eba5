"""The continuous, restartable ingest: follow the log table and keep the message sink current.

Time is cut into spans by when logs arrive. Spark's state store holds the events that each transaction got in
the current span, so its size follows the span and not the chain's history. A micro-batch of raw logs adds to it and
gives out just the transactions it changed. Their event lists are archived, and a small index keeps a number per
transaction and batch. A transaction that had events in an earlier span is found by that index, and only the
archived batches it names are read. So a log that arrives after its transaction was published, be it
a minute or a year, ends up in a newer version of the same message, with the same message id.

Only then is the chain's cursor recorded: the highest block read, whether or not its logs were accepted. A
second query writes the logs that do not decode, with their reason, to the quarantine.

Each write of batch ``n`` replaces exactly what is tagged ``n``, and Spark
replays an unfinished batch with the same id, time, input and state after a restart,
so a crash at any point leaves one copy of every message version. Readers of
the sink take each message's latest version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainlog import catalog
from chainlog.operators import decode
from chainlog.operators.messages import to_messages
from chainlog.operators.publish import RUN_SCHEMA
from chainlog.operators.transactions import event_list, records_of
from chainlog.sources.cursors import write_cursor
from chainlog.sources.tables import path_exists
from chainlog.streaming.logs import stream_reject_quarantine

KEY = ["chain_id", "transaction_hash"]
STATE_SPAN = "1 day"


def transaction_events(classified: DataFrame, span: str = STATE_SPAN) -> DataFrame:
    """The events that each transaction got in a ``span`` of arrival time, and ``high``, their highest block.

    ``classified`` has logs with the ``reason`` why they are rejected. Rejected logs of a chain share one row without a hash, an empty list and their highest block.
    """
    accepted = F.col("reason").isNull()
    # The time of the micro-batch: it never runs back, so no log is ever too late for the state.
    arrived = classified.withColumn("arrived", F.current_timestamp()).withWatermark("arrived", "0 seconds")
    return (
        decode.decode_as_far_as_possible(arrived, ("arrived",))
        .withColumn("transaction_hash", F.when(accepted, F.col("transaction_hash")))
        .groupBy(F.window("arrived", span).alias("span"), *KEY)
        .agg(event_list(accepted), F.max("block_number").alias("high"))
        .withColumn("span", F.col("span.start"))
    )


def _key_number() -> Column:
    """A short number of a transaction; different ones seldom share it, and then only a file more is read."""
    return F.hash(*KEY).alias("key")


def _write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write what belongs to a micro-batch, in place of what an unfinished run of it has left."""
    writer = rows.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("_batch").parquet(path)


def earlier_batches(changed: DataFrame, workspace: str) -> list[int]:
    """The batches of earlier spans that hold events of the transactions in ``changed``."""
    spark, path = changed.sparkSession, f"{workspace}/event-index"
    if not path_exists(spark, path):
        return []
    index = spark.read.schema("span timestamp, key int, _batch bigint").parquet(path)
    mine = changed.select("span", _key_number()).distinct().withColumnRenamed("span", "own_span")
    return [r[0] for r in index.join(mine, "key").where("span < own_span").select("_batch").distinct().collect()]


def with_earlier_events(changed: DataFrame, workspace: str) -> DataFrame:
    """``changed`` with each transaction's events of all spans."""
    batches = earlier_batches(changed, workspace)
    if not batches:
        return changed
    columns = ["span", *KEY, "_sorted"]
    archive = changed.sparkSession.read.schema(changed.select(*columns).schema.add("_batch", "long")).parquet(f"{workspace}/events")
    own = changed.select(*KEY, F.col("span").alias("own_span"))
    # A transaction that several batches of one span changed has its whole list in the last of them.
    earlier = (
        archive.where(F.col("_batch").isin(batches))
        .join(own, KEY)
        .where("span < own_span")
        .groupBy("span", *KEY)
        .agg(F.max_by("_sorted", "_batch").alias("_sorted"))
    )
    lists = changed.select(*columns).unionByName(earlier)
    return lists.groupBy(*KEY).agg(F.array_sort(F.flatten(F.collect_list("_sorted"))).alias("_sorted"))


def write_changes(changed: DataFrame, batch_id: int, workspace: str, prefix: str, move_cursors: bool = True) -> None:
    """Write the messages of the transactions that a micro-batch changed, archive its events, then write the cursors."""
    changed.persist()  # a second run of the batch's plan would update its state again
    try:
        transactions = changed.where(F.col("transaction_hash").isNotNull())
        _write_batch(to_messages(records_of(with_earlier_events(transactions, workspace)), prefix), f"{workspace}/messages", batch_id)
        _write_batch(transactions.select("span", *KEY, "_sorted"), f"{workspace}/events", batch_id)
        _write_batch(transactions.select("span", _key_number()).sort("key"), f"{workspace}/event-index", batch_id)
        high = changed.groupBy("chain_id").agg(F.max("high").alias("high")).where("high IS NOT NULL").collect()
    finally:
        changed.unpersist()
    for chain in high if move_cursors else ():
        write_cursor(changed.sparkSession, workspace, chain["chain_id"], chain["high"], None)


def start_messages(
    classified: DataFrame, workspace: str, checkpoint: str, prefix: str, trigger: dict | None, span: str, move_cursors: bool = True
) -> StreamingQuery:
    """Start keeping the messages of a stream of classified logs, of any chains, current in ``workspace``."""
    writer = (
        transaction_events(classified, span)
        .writeStream.outputMode("update")
        .foreachBatch(lambda changed, n: write_changes(changed, n, workspace, prefix, move_cursors))
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_ingest_stream(
    logs: DataFrame,
    workspace: str,
    checkpoint: str,
    chain_id: int,
    contract: str,
    prefix: str = catalog.DEFAULT_SUBJECT_PREFIX,
    trigger: dict | None = None,
    span: str = STATE_SPAN,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the continuous ingest of a log stream into ``workspace``: the message query and the quarantine query.

    Events stay in the state store for the ``span`` of arrival time in which they came. It can't be changed for a running workspace.
    """
    classified = decode.classify_logs(logs, chain_id, contract)
    return (
        start_messages(classified, workspace, f"{checkpoint}/messages", prefix, trigger, span),
        stream_reject_quarantine(logs, f"{workspace}/quarantine", f"{checkpoint}/quarantine", chain_id, contract, trigger),
    )


def current_messages(spark: SparkSession, workspace: str) -> DataFrame:
    """The message sink as readers see it: the latest version of each transaction's message."""
    path = f"{workspace}/messages"
    if not path_exists(spark, path):
        return spark.createDataFrame([], RUN_SCHEMA)
    versions = spark.read.schema(RUN_SCHEMA + ", _batch bigint").parquet(path)
    latest = versions.groupBy(*KEY).agg(
        F.max_by(F.struct(*[c for c in catalog.MESSAGE_COLUMNS if c not in KEY]), "_batch").alias("m")
    )
    return latest.select(*(F.col(c if c in KEY else f"m.{c}") for c in catalog.MESSAGE_COLUMNS))
