"""The whole way from recorded node replies to messages, for all chains at once.

One run takes what is there: the replies are followed up to the head (see ``replies``), the logs this releases
become messages (see ``ingest``), and only then are the cursors set to the last block followed. Each
part goes on from its own checkpoint, so a run that stops anywhere is simply started again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlog import catalog
from chainlog.operators.decode import reject_reason
from chainlog.sources.cursors import write_cursor
from chainlog.sources.node import RAW_LOG_SCHEMA
from chainlog.streaming import replies
from chainlog.streaming.ingest import STATE_SPAN, current_messages, start_messages

_ONCE = {"availableNow": True}


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_from_node(
    answers: DataFrame,
    starts: DataFrame,
    heads: Callable[[], DataFrame],
    workspace: str,
    cursors: DataFrame | None = None,
    prefix: str = catalog.DEFAULT_SUBJECT_PREFIX,
    span: str = STATE_SPAN,
) -> DataFrame:
    """Take in a stream of node replies as far as it goes now; returns the current messages.

    ``starts`` and ``heads`` are those of :func:`chainlog.streaming.replies.follow_node_logs`. The nodes were asked for certain
    contracts only, so logs of any address count. Rejected logs go to ``quarantine`` in the workspace. ``cursors`` are
    used until the workspace has its own.
    """
    spark = answers.sparkSession
    _finish(replies.follow_node_logs(answers, starts, heads, workspace, f"{workspace}/_checkpoint/replies", _ONCE))
    released = spark.readStream.schema(RAW_LOG_SCHEMA + ", batch bigint").parquet(f"{workspace}/logs").drop("batch")
    classified = released.withColumn("reason", reject_reason(F.lower("address")))
    rejected = classified.where(F.col("reason").isNotNull()).writeStream.format("parquet")
    _finish(rejected.option("checkpointLocation", f"{workspace}/_checkpoint/quarantine").trigger(**_ONCE).start(f"{workspace}/quarantine"))
    _finish(start_messages(classified, workspace, f"{workspace}/_checkpoint/messages", prefix, _ONCE, span, move_cursors=False))
    for chain in replies.positions(spark, workspace).collect():  # one row per chain
        write_cursor(spark, workspace, chain["chain_id"], chain["last_block"], cursors)
    return current_messages(spark, workspace)
