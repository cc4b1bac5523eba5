"""Sending again what an outage lost."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlog import catalog
from chainlog.functions.ranking import with_positions
from chainlog.operators.messages import message_id_of, payload_of, subject_of
from chainlog.operators.transactions import group_transactions
from chainlog.session import ship_package
from chainlog.sources.tables import path_exists

KEY = ["chain_id", "transaction_hash"]


def repair_delivery(events: DataFrame, audit: DataFrame, sink: str, prefix: str = catalog.DEFAULT_SUBJECT_PREFIX) -> DataFrame:
    """Append to ``sink`` a whole message for every row of ``audit`` that needs one; returns those appended.

    ``reason`` is 'missing', 'unacknowledged' or, for a delivered message whose header names another block or log, 'wrong_header'.
    ``position`` is the order of sending in each chain. Transactions that the reader has yet to reach and sends without events need
    nothing. What an earlier run has put into the sink is not sent again.
    """
    spark = events.sparkSession
    ship_package(spark)
    reason = F.when(F.col("status").isin("missing", "unacknowledged"), F.col("status")).when(
        (F.col("status") == "delivered") & ~F.col("header_matches"), "wrong_header"
    )
    needed = audit.select(*KEY, reason.alias("reason")).where(F.col("reason").isNotNull())
    records = group_transactions(events.join(needed, KEY, "left_semi"))
    messages = records.join(needed, KEY).select(
        "chain_id",
        "block_number",
        "first_log_index",
        "transaction_hash",
        subject_of(prefix, F.col("transaction_hash")).alias("subject"),
        message_id_of(F.col("chain_id"), F.col("transaction_hash")).alias("message_id"),
        payload_of(records).alias("payload"),
        "reason",
    )
    ordered = with_positions(messages, ["chain_id", "block_number", "first_log_index", "transaction_hash"], {"position": 1})
    if path_exists(spark, sink):
        ordered = ordered.join(spark.read.schema(ordered.schema).parquet(sink), "message_id", "left_anti").select(*ordered.columns)
    run = f"{sink.rstrip('/')}/run={uuid.uuid4().hex}"
    ordered.write.parquet(run)
    return spark.read.schema(ordered.schema).parquet(run)
