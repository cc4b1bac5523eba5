"""Reader progress: block ranges read, the durable cursor, resuming and lag behind the head.

The reader reads fixed-size block ranges. Its durable cursor is the end of the
last range whose messages are all delivered: an undelivered message holds the
cursor below its range, empty ranges still advance it, and it never moves back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlog.session import bounded_broadcast

DEFAULT_BUCKET_BLOCKS = 1_000
DEFAULT_CHUNK_BLOCKS = 1_000_000


def distinct_ranges(ranges: DataFrame) -> DataFrame:
    """One row per (chain, start_block); stored copies of a range collapse to one."""
    return ranges.groupBy("chain_id", "start_block").agg(
        F.max("end_block").alias("end_block"), F.max("read_at").alias("read_at")
    )


def ranges_holding(ranges: DataFrame, items: DataFrame, bucket_blocks: int = DEFAULT_BUCKET_BLOCKS) -> DataFrame:
    """Pairs (range, item) with ``start_block <= block_number <= end_block`` on the same chain, with the columns of both.

    A range join done as an equi-join: each range is listed under every
    ``bucket_blocks``-wide bucket it touches, each item under its own bucket,
    and the pairs are filtered on the exact bounds. A 50-block range touches
    one or two buckets, so the listing stays close to the range count.
    """
    r = ranges.select(
        F.col("chain_id").alias("_r_chain"),
        *(c for c in ranges.columns if c != "chain_id"),
        F.explode(
            F.sequence(
                F.floor(F.col("start_block") / bucket_blocks), F.floor(F.col("end_block") / bucket_blocks)
            )
        ).alias("_bucket"),
    )
    i = items.withColumn("_bucket", F.floor(F.col("block_number") / bucket_blocks))
    return i.join(
        r,
        (i["chain_id"] == r["_r_chain"])
        & (i["_bucket"] == r["_bucket"])
        & F.col("block_number").between(F.col("start_block"), F.col("end_block")),
    ).drop("_r_chain", "_bucket")


def pending_by_range(ranges: DataFrame, pending: DataFrame) -> DataFrame:
    """Undelivered messages counted per read range, with the oldest first attempt in it."""
    pairs = ranges_holding(
        distinct_ranges(ranges).select("chain_id", "start_block", "end_block"),
        pending.select("chain_id", "block_number", "first_attempt_at"),
    )
    return pairs.groupBy("chain_id", "start_block", "end_block").agg(
        F.count(F.lit(1)).alias("pending"), F.min("first_attempt_at").alias("oldest_attempt_at")
    )


def commit_cursor(ranges: DataFrame, pending: DataFrame, cursors: DataFrame) -> DataFrame:
    """Per chain, the new durable cursor and whether it moved.

    The least pending block per chain is a one-row-per-chain table, broadcast
    to the range scan after a size check.
    """
    least_pending = pending.groupBy("chain_id").agg(F.min("block_number").alias("_p"))
    r = ranges.select("chain_id", "end_block").join(
        bounded_broadcast(least_pending), "chain_id", "left"
    )
    candidate = (
        r.where(F.col("_p").isNull() | (F.col("end_block") < F.col("_p")))
        .groupBy("chain_id")
        .agg(F.max("end_block").alias("_candidate"))
    )
    chains = ranges.select("chain_id").union(cursors.select("chain_id")).distinct()
    stored = cursors.groupBy("chain_id").agg(F.max("last_block").alias("_stored"))
    joined = chains.join(candidate, "chain_id", "left").join(stored, "chain_id", "left")
    last_block = F.greatest(F.col("_stored"), F.col("_candidate"))
    return (
        joined.select(
            "chain_id",
            last_block.alias("last_block"),
            (F.col("_stored").isNull() | (last_block != F.col("_stored"))).alias("moved"),
        )
        .where(F.col("last_block").isNotNull())
    )


def resume_start(
    cursors: DataFrame, chain_id: int, initial_block: int | None, foreign_cursors_fail: bool = True
) -> int:
    """The first unprocessed block of a chain, validating the (tiny) cursor table first.

    Fails when there is no cursor for the chain and no usable initial block.
    When the table holds cursors of other chains only (it may belong to
    another deployment) it fails too, unless ``foreign_cursors_fail`` is off,
    in which case a given initial block is used.
    """
    rows = cursors.where(F.col("chain_id") == F.lit(chain_id)).select("last_block").collect()
    mine = [r.last_block for r in rows]
    if not mine and (foreign_cursors_fail or not initial_block) and not cursors.isEmpty():
        raise ValueError(f"the cursor table has cursors only for other chains than {chain_id}")
    if mine:
        return max(mine) + 1
    if not initial_block:
        raise ValueError(f"no cursor for chain {chain_id} and no initial block")
    return initial_block


def resume_logs(logs: DataFrame, cursors: DataFrame, chain_id: int, initial_block: int | None) -> DataFrame:
    """The chain's logs not yet processed: block_number at or after the resume block."""
    start = resume_start(cursors, chain_id, initial_block)
    return logs.where((F.col("chain_id") == F.lit(chain_id)) & (F.col("block_number") >= F.lit(start)))


def chain_lag(cursors: DataFrame, heads: DataFrame, logs: DataFrame) -> DataFrame:
    """Per cursor: the known head, the processed block, lag in blocks and whether caught up.

    The head is the latest observation of the chain (ties: higher head); a
    chain never observed falls back to its highest stored log block. Logs are
    read only if there is such a chain.
    """
    latest = heads.groupBy("chain_id").agg(
        F.max(F.struct("observed_at", "head_block"))["head_block"].alias("_observed")
    )
    unobserved = cursors.select("chain_id").distinct().join(latest.where(F.col("_observed").isNotNull()), "chain_id", "left_anti")
    seen = (
        logs.join(bounded_broadcast(unobserved), "chain_id", "left_semi")
        .groupBy("chain_id")
        .agg(F.max("block_number").alias("_seen"))
    )
    head = F.coalesce(F.col("_observed"), F.col("_seen"))
    lag = F.when(head.isNotNull(), F.greatest(head - F.col("last_block"), F.lit(0)))
    return (
        cursors.select("chain_id", "last_block")
        .join(bounded_broadcast(latest), "chain_id", "left")
        .join(seen, "chain_id", "left")
        .select(
            "chain_id",
            head.alias("head_block"),
            "last_block",
            lag.cast("bigint").alias("lag"),
            (lag <= 1).alias("caught_up"),
        )
    )


def with_previous_end(ranges: DataFrame, chunk_blocks: int = DEFAULT_CHUNK_BLOCKS) -> DataFrame:
    """``ranges`` with ``_prev_end``: the greatest end of the chain's ranges before each, by (start, end); null for the first.

    The running maximum is computed in two levels (chunks of ``chunk_blocks``
    start blocks, then ranges in a chunk), so no window spans a whole chain.
    """
    r = ranges.withColumn("_chunk", F.floor(F.col("start_block") / chunk_blocks))
    chunk_max = r.groupBy("chain_id", "_chunk").agg(F.max("end_block").alias("_cmax"))
    before_chunk = chunk_max.select(
        "chain_id",
        "_chunk",
        F.max("_cmax")
        .over(Window.partitionBy("chain_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_prev_chunks"),
    )
    in_chunk = Window.partitionBy("chain_id", "_chunk").orderBy("start_block", "end_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_end = F.greatest(F.col("_prev_chunks"), F.max("end_block").over(in_chunk))
    return (
        r.join(before_chunk, ["chain_id", "_chunk"])
        .withColumn("_prev_end", prev_end)
        .select(*ranges.columns, "_prev_end")
    )


def unread_stretches(ranges: DataFrame, bounds: DataFrame) -> DataFrame:
    """(chain_id, from_block, to_block): the longest stretches within ``first..head`` that no range covers.

    ``ranges`` has chain_id, start_block and end_block, in any order, with
    repeats and overlaps; ``bounds`` has one row per chain: chain_id, first and
    head. The blocks just outside the bounds count as ranges, so that every
    stretch lies between two ranges.
    """
    edge = lambda block: bounds.select("chain_id", block.alias("start_block"), block.alias("end_block"))
    known = ranges.join(bounds.select("chain_id"), "chain_id", "left_semi").select("chain_id", "start_block", "end_block")
    edges = edge(F.col("first") - 1).union(edge(F.col("head") + 1))
    return (
        with_previous_end(known.union(edges).distinct())
        .select("chain_id", (F.col("_prev_end") + 1).alias("from_block"), (F.col("start_block") - 1).alias("to_block"))
        .where("from_block <= to_block")
        .join(bounds, "chain_id")
        .where("from_block >= first AND to_block <= head")
        .select("chain_id", "from_block", "to_block")
    )


def find_unread_blocks(
    ranges: DataFrame, requests: DataFrame, heads: DataFrame, watched: DataFrame, cursors: DataFrame
) -> DataFrame:
    """Stretches of blocks up to each chain's greatest head that nobody has read.

    ``ranges`` are those the reader recorded; ``requests`` are the ranges asked of
    a node (chain_id, from_block, to_block), with ``good`` true where the answer
    was readable. A chain is looked at from the first block that any of them or
    a watched contract names. ``skipped`` marks stretches that begin at or
    below the chain's cursor, which a resumed reader would never read.
    """
    asked = requests.select("chain_id", F.col("from_block").alias("start_block"), F.col("to_block").alias("end_block"), "good")
    starts = [t.groupBy("chain_id").agg(F.min("start_block").alias("first")) for t in (ranges, asked, watched)]
    first = starts[0].union(starts[1]).union(starts[2]).groupBy("chain_id").agg(F.min("first").alias("first"))
    head = heads.groupBy("chain_id").agg(F.max("head_block").alias("head"))
    read = ranges.select("chain_id", "start_block", "end_block").union(asked.where("good").drop("good"))
    last = cursors.groupBy("chain_id").agg(F.max("last_block").alias("_last"))
    return (
        unread_stretches(read, first.join(head, "chain_id"))
        .join(last, "chain_id", "left")
        .select(
            "chain_id",
            "from_block",
            "to_block",
            (F.col("to_block") - F.col("from_block") + 1).alias("blocks"),
            F.coalesce(F.col("from_block") <= F.col("_last"), F.lit(False)).alias("skipped"),
        )
    )


def reader_progress(ranges: DataFrame, chunk_blocks: int = DEFAULT_CHUNK_BLOCKS) -> DataFrame:
    """Per chain: ranges read, span, blocks covered by their union, gaps, overlaps, latest read.

    A range overlaps when it starts at or below the greatest end of the ranges
    before it; the blocks it adds to the union are those after both its start
    and that end.
    """
    per_range = (
        with_previous_end(ranges.select("chain_id", "start_block", "end_block", "read_at"), chunk_blocks)
        .select(
            "chain_id",
            "start_block",
            "end_block",
            "read_at",
            (F.col("_prev_end").isNotNull() & (F.col("start_block") <= F.col("_prev_end"))).alias("_overlap"),
            F.greatest(
                F.col("end_block")
                - F.greatest(F.col("start_block") - 1, F.coalesce(F.col("_prev_end"), F.col("start_block") - 1)),
                F.lit(0),
            ).alias("_new_blocks"),
        )
    )
    return per_range.groupBy("chain_id").agg(
        F.count(F.lit(1)).alias("ranges"),
        F.min("start_block").alias("first_block"),
        F.max("end_block").alias("last_block"),
        F.sum("_new_blocks").cast("bigint").alias("blocks_covered"),
        (F.max("end_block") - F.min("start_block") + 1 - F.sum("_new_blocks")).cast("bigint").alias("gap_blocks"),
        F.sum(F.col("_overlap").cast("long")).cast("bigint").alias("overlapping_ranges"),
        F.max("read_at").alias("last_read_at"),
    )
