"""Following chain nodes through their recorded answers, never past a block that nobody has read.

Each chain has a position: the last block up to which every block has been
answered and the head has been reached. Logs behind it are written once, and
those beyond it wait with the ranges they came in. A range that stays
unanswered holds back all later blocks of its chain until it is answered.

Version ``n + 1`` of ``{workspace}/state`` (positions, waiting ranges, waiting
logs) is the state after micro-batch ``n``. It is committed last, so a batch that
died half-way is written anew in full and one that was finished is left alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainlog.catalog import LOG_COLUMNS
from chainlog.operators.cursor import ranges_holding, unread_stretches
from chainlog.sources.node import RAW_LOG_SCHEMA
from chainlog.sources.replies import good_replies, reply_logs
from chainlog.sources.tables import commit_version, is_committed, latest_committed, version_path

_POSITIONS = "chain_id bigint, last_block bigint"
_RANGES = "chain_id bigint, start_block bigint, end_block bigint, received_at timestamp, reply_id bigint"
_LOGS = RAW_LOG_SCHEMA + ", reply_id bigint"


def _read_state(spark: SparkSession, workspace: str, version: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(positions, waiting ranges, waiting logs) of one version of the state."""
    path = version_path(f"{workspace}/state", version)
    tables = (("positions", _POSITIONS), ("ranges", _RANGES), ("logs", _LOGS))
    return tuple(spark.read.schema(schema).parquet(f"{path}/{name}") for name, schema in tables)


def next_positions(positions: DataFrame, ranges: DataFrame, heads: DataFrame) -> DataFrame:
    """``positions`` moved up to the block before the first unanswered one, or to the head."""
    head = heads.groupBy("chain_id").agg(F.max("head_block").alias("head"))
    bounds = positions.select("chain_id", (F.col("last_block") + 1).alias("first")).join(head, "chain_id")
    stop = unread_stretches(ranges, bounds).groupBy("chain_id").agg((F.min("from_block") - 1).alias("_stop"))
    reached = F.greatest("last_block", F.coalesce("_stop", "head"))
    return (
        positions.join(head, "chain_id", "left").join(stop, "chain_id", "left").select("chain_id", reached.alias("last_block"))
    )


def _released(logs: DataFrame, ranges: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """The logs of the blocks between two positions, each block's from the earliest reply that holds it."""
    moved = before.withColumnRenamed("last_block", "_before").join(
        after.withColumnRenamed("last_block", "_after"), "chain_id"
    )
    due = logs.join(moved, "chain_id").where("block_number > _before AND block_number <= _after")
    holding = ranges_holding(
        ranges.select("chain_id", "start_block", "end_block", F.struct("received_at", "reply_id").alias("_reply")),
        due.select("chain_id", "block_number").distinct(),
    )
    earliest = holding.groupBy("chain_id", "block_number").agg(F.min("_reply")["reply_id"].alias("reply_id"))
    return due.join(earliest, ["chain_id", "block_number", "reply_id"], "left_semi").select(*LOG_COLUMNS)


def follow_batch(
    batch: DataFrame, batch_id: int, starts: DataFrame, heads: Callable[[], DataFrame], workspace: str
) -> None:
    """Take in the replies of one micro-batch and write the logs up to each chain's new position."""
    spark, state, target = batch.sparkSession, f"{workspace}/state", batch_id + 1
    if is_committed(spark, state, target):
        return
    path = version_path(state, target)
    positions = starts.select("chain_id", (F.col("start_block") - 1).alias("last_block"))
    answers = good_replies(batch).persist()
    try:
        ranges = answers.select(
            "chain_id", F.col("from_block").alias("start_block"), F.col("to_block").alias("end_block"), "received_at", "reply_id"
        )
        logs = reply_logs(answers, "reply_id").where("block_number IS NOT NULL")
        earlier = latest_committed(spark, state, below=target)
        if earlier is not None:
            stored, waiting_ranges, waiting_logs = _read_state(spark, workspace, earlier)
            positions = stored.union(positions.join(stored, "chain_id", "left_anti"))
            ranges, logs = waiting_ranges.union(ranges), waiting_logs.union(logs)
        next_positions(positions, ranges, heads()).write.mode("overwrite").parquet(f"{path}/positions")
        reached = spark.read.schema(_POSITIONS).parquet(f"{path}/positions")
        _released(logs, ranges, positions, reached).write.mode("overwrite").parquet(f"{workspace}/logs/batch={batch_id}")
        for name, rows, block in (("ranges", ranges, "end_block"), ("logs", logs, "block_number")):
            waits = F.col("last_block").isNull() | (F.col(block) > F.col("last_block"))
            left = rows.join(reached, "chain_id", "left").where(waits).select(*rows.columns)
            left.write.mode("overwrite").parquet(f"{path}/{name}")
        commit_version(spark, state, target)
    finally:
        answers.unpersist()


def follow_node_logs(
    replies: DataFrame,
    starts: DataFrame,
    heads: Callable[[], DataFrame],
    workspace: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Follow a stream of node replies; :func:`followed_node_logs` reads the logs it has released.

    ``starts`` has each chain's first block (chain_id, start_block), used until the
    chain has a position. ``heads`` gives observed heads (chain_id, head_block)
    and is asked anew for every micro-batch.
    """
    writer = replies.writeStream.foreachBatch(
        lambda batch, n: follow_batch(batch, n, starts, heads, workspace)
    ).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def followed_node_logs(spark: SparkSession, workspace: str, heads: DataFrame) -> DataFrame:
    """The released logs, and those still waiting for a head that ``heads`` has reached since."""
    version = latest_committed(spark, f"{workspace}/state")
    if version is None:
        return spark.createDataFrame([], RAW_LOG_SCHEMA)
    positions, ranges, logs = _read_state(spark, workspace, version)
    written = spark.read.schema(RAW_LOG_SCHEMA + ", batch bigint").parquet(f"{workspace}/logs")
    due = _released(logs, ranges, positions, next_positions(positions, ranges, heads))
    return written.where(F.col("batch") < version).select(*LOG_COLUMNS).union(due)


def positions(spark: SparkSession, workspace: str) -> DataFrame:
    """(chain_id, last_block): how far each chain has been followed."""
    version = latest_committed(spark, f"{workspace}/state")
    return spark.createDataFrame([], _POSITIONS) if version is None else _read_state(spark, workspace, version)[0]
