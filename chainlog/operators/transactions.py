"""Ordering decoded events and grouping them into per-transaction records.

A transaction record holds the events of one (chain_id, transaction_hash) in
chain order (block number, then log index). Its header (block, first log index,
caller) comes from the earliest event, so a hash seen in two blocks is reported
under the lower one. Grouping is one hash aggregation: partial lists are built
map-side and merged after a single exchange on the transaction key, then each
list is sorted in place; no global sort runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlog import catalog
from chainlog.functions.ranking import with_positions

# Fields of one element of a record's ``events`` array. block_number and
# log_index come first so that sorting the array puts it in chain order; the
# remaining fields only break ties between repeated logs deterministically.
EVENT_ELEMENT_FIELDS = ("block_number", "log_index", "caller", "type") + catalog.PAYLOAD_COLUMNS
# Fields of an element of the record as stored: the block is the record's, so
# after sorting it is dropped from each element, as on the wire.
RECORD_EVENT_FIELDS = EVENT_ELEMENT_FIELDS[1:]


def event_list(accepted: Column | None = None) -> Column:
    """An aggregate of a transaction's events, in chain order; with ``accepted``, of those rows alone."""
    element = F.struct(*[F.col(c) for c in EVENT_ELEMENT_FIELDS])
    return F.array_sort(F.collect_list(element if accepted is None else F.when(accepted, element))).alias("_sorted")


def records_of(grouped: DataFrame) -> DataFrame:
    """Transaction records from rows of (chain_id, transaction_hash) and their :func:`event_list`."""
    first = F.col("_sorted")[0]
    return grouped.select(
        "chain_id",
        "transaction_hash",
        first["block_number"].alias("block_number"),
        first["log_index"].alias("first_log_index"),
        first["caller"].alias("caller"),
        F.transform("_sorted", lambda e: F.struct(*[e[c].alias(c) for c in RECORD_EVENT_FIELDS])).alias("events"),
    )


def group_transactions(events: DataFrame) -> DataFrame:
    """One record per (chain_id, transaction_hash) with its events in chain order.

    Columns: chain_id, transaction_hash, block_number, first_log_index, caller,
    events (array of structs in ``RECORD_EVENT_FIELDS`` order).
    """
    return records_of(events.groupBy("chain_id", "transaction_hash").agg(event_list()))


def transaction_summary(events: DataFrame) -> DataFrame:
    """The record header and event count, without building the event list.

    ``min`` over a (block, index, caller) struct picks the earliest event in
    one partial/final aggregation with constant state per group.
    """
    first = F.min(F.struct("block_number", "log_index", "caller")).alias("first")
    return events.groupBy("chain_id", "transaction_hash").agg(
        first, F.count(F.lit(1)).alias("event_count")
    ).select(
        "chain_id",
        "transaction_hash",
        F.col("first.block_number").alias("block_number"),
        F.col("first.log_index").alias("first_log_index"),
        F.col("first.caller").alias("caller"),
        "event_count",
    )


def order_events(events: DataFrame) -> DataFrame:
    """Events with ``position``: their 1-based rank in (chain_id, block_number) by log index.

    Position is data, so any later stage can restore chain order without a
    global sort. Repeated logs (equal log index) take consecutive positions.
    """
    order = ["chain_id", "block_number", "log_index", "transaction_hash", "caller", "type", *catalog.PAYLOAD_COLUMNS]
    return with_positions(events, order, {"position": 2})


def order_transactions(transactions: DataFrame) -> DataFrame:
    """Publication order: block_position within a block and chain_position within the chain.

    Ties on first log index (interleaved transactions) are broken by hash.
    """
    keys = transactions.select("chain_id", "transaction_hash", "block_number", "first_log_index")
    order = ["chain_id", "block_number", "first_log_index", "transaction_hash"]
    return with_positions(keys, order, {"block_position": 2, "chain_position": 1})


def flatten_events(transactions: DataFrame) -> DataFrame:
    """Audit table: one row per element of each record, with its header and event count."""
    exploded = transactions.select(
        "chain_id",
        "transaction_hash",
        F.col("block_number").alias("tx_block_number"),
        F.col("caller").alias("tx_caller"),
        F.size("events").cast("bigint").alias("event_count"),
        F.posexplode("events").alias("pos", "e"),
    )
    return exploded.select(
        "chain_id",
        "transaction_hash",
        (F.col("pos") + 1).cast("bigint").alias("event_position"),
        "tx_block_number",
        "tx_caller",
        "event_count",
        F.col("e.log_index").alias("log_index"),
        F.col("e.caller").alias("caller"),
        F.col("e.type").alias("type"),
        *[F.col(f"e.{c}").alias(c) for c in catalog.PAYLOAD_COLUMNS],
    )


def event_positions(events: DataFrame) -> DataFrame:
    """Decoded events with ``event_position``: their 1-based place in their transaction record.

    The order is the record's (block, log index, then the remaining fields). The events of
    a huge transaction are ranked by many tasks and never gathered in one place.
    """
    return with_positions(events, ["chain_id", "transaction_hash", *EVENT_ELEMENT_FIELDS], {"event_position": 2})


def flatten_decoded_events(events: DataFrame) -> DataFrame:
    """The audit table of :func:`flatten_events`, computed from decoded events without building records.

    The header of each transaction (earliest event's block and caller, event
    count) is a constant-state aggregation joined back on the transaction
    key, and positions come from :func:`event_positions`.
    """
    header = transaction_summary(events).select(
        "chain_id",
        "transaction_hash",
        F.col("block_number").alias("tx_block_number"),
        F.col("caller").alias("tx_caller"),
        "event_count",
    )
    positioned = event_positions(events)
    return positioned.join(header, ["chain_id", "transaction_hash"]).select(
        "chain_id",
        "transaction_hash",
        "event_position",
        "tx_block_number",
        "tx_caller",
        "event_count",
        "log_index",
        "caller",
        "type",
        *catalog.PAYLOAD_COLUMNS,
    )


def decoded_type_transitions(events: DataFrame) -> DataFrame:
    """The counts of :func:`type_transitions`, computed from decoded events without building records.

    Each event is paired with the next one of its transaction by joining on
    (transaction, position) = (transaction, position - 1); the join key
    includes the position, so a long transaction spreads over all tasks.
    """
    positioned = event_positions(events).select("chain_id", "transaction_hash", "event_position", "type")
    nxt = positioned.select(
        "chain_id",
        "transaction_hash",
        (F.col("event_position") - 1).alias("event_position"),
        F.col("type").alias("to_type"),
    )
    pairs = positioned.withColumnRenamed("type", "from_type").join(
        nxt, ["chain_id", "transaction_hash", "event_position"]
    )
    return pairs.groupBy("chain_id", "from_type", "to_type").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("transaction_hash").alias("transactions"),
    )


def regroup_flattened(flat: DataFrame) -> DataFrame:
    """Inverse of :func:`flatten_events`: records rebuilt from their audit rows."""
    element = F.struct(
        F.col("tx_block_number").alias("_tx_block"),
        "event_position",
        "log_index",
        "caller",
        "type",
        *catalog.PAYLOAD_COLUMNS,
    )
    grouped = flat.groupBy("chain_id", "transaction_hash", "tx_block_number", "tx_caller").agg(
        F.array_sort(F.collect_list(element)).alias("events")
    )
    return grouped.select(
        "chain_id",
        "transaction_hash",
        F.col("tx_block_number").alias("block_number"),
        F.col("events")[0]["log_index"].alias("first_log_index"),
        F.col("tx_caller").alias("caller"),
        F.transform(
            "events",
            lambda e: F.struct(
                e["log_index"].alias("log_index"),
                e["caller"].alias("caller"),
                e["type"].alias("type"),
                *[e[c].alias(c) for c in catalog.PAYLOAD_COLUMNS],
            ),
        ).alias("events"),
    )


def type_transitions(transactions: DataFrame) -> DataFrame:
    """Counts of consecutive event-type pairs inside records, and records containing each pair."""
    types = F.transform("events", lambda e: e["type"])
    pairs = F.arrays_zip(
        F.slice(types, 1, F.greatest(F.size("events") - 1, F.lit(0))).alias("from_type"),
        F.slice(types, 2, F.greatest(F.size("events") - 1, F.lit(0))).alias("to_type"),
    )
    exploded = transactions.select(
        "chain_id", "transaction_hash", F.explode(pairs).alias("p")
    ).select("chain_id", "transaction_hash", "p.from_type", "p.to_type")
    return exploded.groupBy("chain_id", "from_type", "to_type").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("transaction_hash").alias("transactions"),
    )


def range_summary(
    transactions: DataFrame,
    chain_id: int,
    start: int,
    head: int,
    size: int = catalog.DEFAULT_BATCH_BLOCKS,
) -> DataFrame:
    """One row per ``size``-block range of a chain from ``start`` to ``head``, empty ones included.

    The ranges come from ``spark.range`` (generated in parallel, never
    collected). Transactions are counted per range start first, so the join
    that brings in the counts sees one row per non-empty range.
    """
    if size < 1:
        raise ValueError("range size must be at least 1")
    spark = transactions.sparkSession
    ranges = spark.range(start, head + 1, size).select(
        F.lit(chain_id).cast("bigint").alias("chain_id"),
        F.col("id").alias("start_block"),
        F.least(F.col("id") + F.lit(size - 1), F.lit(head)).alias("end_block"),
    )
    counts = (
        transactions.where(
            (F.col("chain_id") == F.lit(chain_id)) & F.col("block_number").between(start, head)
        )
        .withColumn(
            "start_block",
            F.lit(start)
            + F.floor((F.col("block_number") - F.lit(start)) / F.lit(size)).cast("bigint")
            * F.lit(size),
        )
        .groupBy("chain_id", "start_block")
        .agg(F.count(F.lit(1)).alias("tx_count"))
    )
    return ranges.join(counts, ["chain_id", "start_block"], "left").select(
        "chain_id",
        "start_block",
        "end_block",
        F.coalesce(F.col("tx_count"), F.lit(0)).cast("bigint").alias("tx_count"),
    )
