"""Streaming jobs over the log table: decoding, quarantine, following the chain head, volume.

Decoding and quarantine are the batch expressions applied to each micro-batch
(they look at one row at a time), so a stream produces exactly the batch
result whatever its batch boundaries. Their sinks are append-only Parquet
folders written through the file sink, which records each batch's files in
its own log: a batch replayed after a restart replaces nothing and adds
nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainlog.catalog import LOG_COLUMNS
from chainlog.operators import decode
from chainlog.session import bounded_broadcast
from chainlog.sources.logs import normalize_logs
from chainlog.sources.tables import commit_version, is_committed, latest_committed, partition_values, version_path
from chainlog.streaming.state import add_batch, join_keys, latest_version


def _start(df: DataFrame, sink: str, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def stream_decode_events(
    logs: DataFrame,
    sink: str,
    checkpoint: str,
    chain_id: int,
    contract: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the typed events of one contract's logs to ``sink`` as logs arrive."""
    return _start(decode.decode_events(logs, chain_id, contract), sink, checkpoint, trigger, None)


def stream_reject_quarantine(
    logs: DataFrame,
    sink: str,
    checkpoint: str,
    chain_id: int,
    contract: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every log of the chain that does not decode, with its reason, to ``sink``."""
    return _start(decode.rejected_logs(logs, chain_id, contract), sink, checkpoint, trigger, None)


_LOG_SCHEMA = (
    "chain_id bigint, address string, topics array<string>, data string, block_number bigint, "
    "log_index bigint, transaction_hash string"
)


_HEADS = "chain_id bigint, head_block bigint"

# Blocks whose waiting logs share a folder.
SPAN_BLOCKS = 100_000


def _span(block: Column) -> Column:
    return F.greatest(F.floor(block / F.lit(SPAN_BLOCKS)), F.lit(0)).cast("bigint")


def _reached(spark: SparkSession, workspace: str, version: int | None) -> DataFrame:
    """The greatest head seen of each chain up to a version; empty before the first one."""
    if version is None:
        return spark.createDataFrame([], _HEADS)
    return spark.read.schema(_HEADS).parquet(version_path(f"{workspace}/heads", version))


def _risen(before: DataFrame, now: DataFrame) -> DataFrame:
    """(chain_id, head_block, _before) of every chain in either table; a head never falls."""
    known = before.select("chain_id", F.col("head_block").alias("_before"))
    return now.join(known, "chain_id", "full").select(
        "chain_id", F.greatest("head_block", "_before").alias("head_block"), "_before"
    )


def _released(spark: SparkSession, workspace: str, risen: DataFrame, below: int) -> DataFrame:
    """Logs of the batches ``below`` one that waited for blocks which their chain's head has now reached.

    Only the folders of those blocks are listed and read.
    """
    store = f"{workspace}/waiting"
    up = risen.where(F.col("_before").isNull() | (F.col("head_block") > F.col("_before")))
    up = up.where(F.col("chain_id").isin([int(c) for c in partition_values(spark, store, "chain_id") if c.isdigit()]))
    folders = []
    for r in up.select("chain_id", _span(F.col("_before")).alias("low"), _span(F.col("head_block")).alias("high")).collect():
        chain = f"{store}/chain_id={r['chain_id']}"
        spans = (int(x) for x in partition_values(spark, chain, "span"))
        folders += [f"{chain}/span={x}" for x in spans if (r["low"] or 0) <= x <= r["high"]]
    if not folders:
        return spark.createDataFrame([], _LOG_SCHEMA)
    waiting = spark.read.schema(_LOG_SCHEMA + ", span bigint, batch bigint").option("basePath", store).parquet(*folders)
    passed = (F.col("block_number") <= F.col("head_block")) & (F.col("block_number") > F.coalesce("_before", F.col("block_number") - 1))
    return waiting.where(F.col("batch") < below).join(bounded_broadcast(up), "chain_id").where(passed).select(*LOG_COLUMNS)


def follow_batch(batch: DataFrame, batch_id: int, heads: Callable[[], DataFrame], workspace: str) -> None:
    """Write the logs of one micro-batch up to the heads, and the earlier ones that the heads have reached since.

    The others are added to ``{workspace}/waiting``, in folders by chain and block, where they stay: a log is
    released by the one batch in which its chain's head passes its block, so nothing is ever rewritten, and a chain
    without a head costs nothing. The heads of a batch are committed before anything else. A batch that died
    half-way therefore splits its logs the same way again and replaces what it wrote; a finished one is left alone.
    """
    spark = batch.sparkSession
    done, seen, target = f"{workspace}/batches", f"{workspace}/heads", batch_id + 1
    if is_committed(spark, done, target):
        return
    before = _reached(spark, workspace, latest_committed(spark, seen, below=target))
    if not is_committed(spark, seen, target):
        _risen(before, heads()).select("chain_id", "head_block").write.mode("overwrite").parquet(version_path(seen, target))
        commit_version(spark, seen, target)
    risen = _risen(before, _reached(spark, workspace, target))

    known = bounded_broadcast(risen.select("chain_id", F.col("head_block").alias("_head")))
    rows = normalize_logs(batch).where(F.col("block_number").isNotNull()).join(known, "chain_id", "left")
    covered = F.coalesce(F.col("block_number") <= F.col("_head"), F.lit(False))
    ready = rows.where(covered).select(*LOG_COLUMNS).unionByName(_released(spark, workspace, risen, batch_id))
    ready.write.mode("overwrite").parquet(f"{workspace}/logs/batch={batch_id}")
    early = rows.where(~covered).select(*LOG_COLUMNS, _span(F.col("block_number")).alias("span"), F.lit(batch_id).alias("batch"))
    (
        early.hint("rebalance", "chain_id", "span")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("chain_id", "span", "batch")
        .parquet(f"{workspace}/waiting")
    )
    commit_version(spark, done, target)


def stream_logs(
    logs: DataFrame, heads: Callable[[], DataFrame], workspace: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Follow the log table: normalised logs up to each chain's head, written below ``workspace``.

    ``heads`` gives one row per chain (chain_id, head_block) and is asked anew
    for every micro-batch. A log past its chain's head waits until the head
    has reached it. :func:`followed_logs` reads the result.
    """
    writer = logs.writeStream.foreachBatch(lambda batch, n: follow_batch(batch, n, heads, workspace)).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def followed_logs(spark: SparkSession, workspace: str, heads: DataFrame) -> DataFrame:
    """The logs that :func:`stream_logs` has written, and those waiting that ``heads`` has reached since."""
    version = latest_committed(spark, f"{workspace}/batches")
    if version is None:
        return spark.createDataFrame([], _LOG_SCHEMA)
    written = spark.read.schema(_LOG_SCHEMA + ", batch bigint").parquet(f"{workspace}/logs")
    risen = _risen(_reached(spark, workspace, version), heads)
    return (
        written.where(F.col("batch") < version)
        .select(*LOG_COLUMNS)
        .unionByName(_released(spark, workspace, risen, version))
    )


def latest_heads(heads: DataFrame) -> DataFrame:
    """Head of each chain: its latest observation (greatest observed_at, then greatest head)."""
    return heads.groupBy("chain_id").agg(
        F.max(F.struct("observed_at", "head_block"))["head_block"].alias("head_block")
    )


_WINDOW = ["chain_id", "window_start"]


def stream_logs_per_window(
    logs: DataFrame, result_path: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Logs, incomplete logs and distinct blocks per chain and ten-minute window of ingestion time, kept current.

    Two queries read the logs. One adds each micro-batch's counts to the totals and needs no state. The other
    keeps the blocks seen in each window as keys in the state store, spread over all its partitions, and adds up
    those never seen before; so a backfill may put any number of blocks into one window. Windows never close: a row
    counts however late it comes. :func:`logs_per_window` reads the result.
    """
    windowed = logs.select("*", F.window("ingested_at", "10 minutes")["start"].alias("window_start"))
    incomplete = F.col("block_number").isNull() | F.col("log_index").isNull() | F.col("transaction_hash").isNull()

    def add_logs(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*_WINDOW).agg(
            F.count(F.lit(1)).alias("logs"), F.count(F.when(incomplete, F.lit(1))).alias("null_metadata")
        )
        add_batch(f"{result_path}/logs", batch_id, counts, _WINDOW)

    def add_blocks(batch: DataFrame, batch_id: int) -> None:
        add_batch(f"{result_path}/blocks", batch_id, batch.groupBy(*_WINDOW).agg(F.count(F.lit(1)).alias("blocks")), _WINDOW)

    blocks = windowed.where(F.col("block_number").isNotNull()).select(*_WINDOW, "block_number").dropDuplicates()
    started = []
    for name, rows, add in (("logs", windowed, add_logs), ("blocks", blocks, add_blocks)):
        writer = rows.writeStream.foreachBatch(add).option("checkpointLocation", f"{checkpoint}/{name}")
        started.append((writer.trigger(**trigger) if trigger else writer).start())
    return started


def logs_per_window(spark: SparkSession, result_path: str) -> DataFrame:
    """The current totals of :func:`stream_logs_per_window`, one row per chain and window."""
    logs, blocks = (latest_version(spark, f"{result_path}/{name}") for name in ("logs", "blocks"))
    if logs is None:
        return spark.createDataFrame(
            [], "chain_id bigint, window_start timestamp, logs bigint, null_metadata bigint, blocks bigint"
        )
    if blocks is None:
        return logs.withColumn("blocks", F.lit(0).cast("bigint"))
    counted = join_keys(logs, blocks, _WINDOW, "left")
    return counted.withColumn("blocks", F.coalesce("blocks", F.lit(0).cast("bigint")))
