"""Delivery of transaction messages: duplicate window, retention, backlog and delivery state.

Messages reach the stream at least once; the stream suppresses a repeat of a
message id that arrives within its duplicate window of the last accepted copy,
and expires messages older than its retention age. These jobs apply the same
rules to the recorded send attempts and acknowledgements.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlog import catalog
from chainlog.functions.ranking import with_positions
from chainlog.functions.timecols import utc_hour
from chainlog.session import ship_package

MESSAGE_KEY = ["chain_id", "transaction_hash"]
ATTEMPT_COLUMNS = [
    "attempt_id",
    "chain_id",
    "transaction_hash",
    "block_number",
    "first_log_index",
    "published_at",
]
# Windows of the duplicate rule that are worked on together.
WINDOWS_PER_STRETCH = 64


def interval_micros(interval: str) -> int:
    """Microseconds of an interval given as text such as '10 minutes' or '1 day'."""
    number, unit = interval.strip().split(None, 1)
    unit = unit.strip().lower().rstrip("s")
    scale = {
        "microsecond": 1,
        "millisecond": 1_000,
        "second": 1_000_000,
        "minute": 60_000_000,
        "hour": 3_600_000_000,
        "day": 86_400_000_000,
        "week": 604_800_000_000,
    }[unit]
    return int(float(number) * scale)


def accept_in_window(
    keys: np.ndarray, times: np.ndarray, window_us: int, state: tuple | None
) -> tuple[np.ndarray, tuple | None]:
    """The duplicate-window rule over rows sorted by (key, time).

    The first row of a key is accepted; a later row is accepted when it is at
    least ``window_us`` after the last accepted row of its key. ``state`` is
    (key, last accepted time) carried in from the previous batch of the same
    sorted stream. Returns the accepted mask and the state to carry on.
    """
    n = len(times)
    keep = np.zeros(n, dtype=bool)
    if n == 0:
        return keep, state
    # A row at least one window after its predecessor of the same key is
    # accepted whatever came before; only rows closer than that need the fold.
    new_key = np.ones(n, dtype=bool)
    new_key[1:] = keys[1:] != keys[:-1]
    gap_ok = np.ones(n, dtype=bool)
    gap_ok[1:] = (times[1:] - times[:-1]) >= window_us
    if state is not None:
        new_key[0] = keys[0] != state[0]
        gap_ok[0] = new_key[0] or times[0] - state[1] >= window_us
    sure = new_key | gap_ok
    keep[sure] = True
    # Rows closer than one window to their predecessor: fold from the last
    # sure row before them (or the carried state when there is none).
    last_sure = np.maximum.accumulate(np.where(sure, np.arange(n), -1))
    anchor = -2
    last_time = state[1] if state is not None else None
    for i in np.flatnonzero(~sure):
        s = last_sure[i]
        if s != anchor:
            anchor = s
            last_time = times[s] if s >= 0 else state[1]
        if times[i] - last_time >= window_us:
            keep[i] = True
            last_time = times[i]
    accepted = np.flatnonzero(keep)
    if len(accepted) and keys[accepted[-1]] == keys[-1]:
        state = (keys[-1], times[accepted[-1]])
    return keep, state


def _fold_partitions(rows: DataFrame, window_us: int, key: list[str]) -> DataFrame:
    """The duplicate-window fold over ``rows`` grouped by ``key`` (hash-partitioned, sorted, streamed)."""
    ordered = (
        rows.withColumn("_k", F.concat_ws("|", *[F.col(c).cast("string") for c in key]))
        .repartition(*key)
        .sortWithinPartitions(*key, "_t", "attempt_id")
    )

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None
        for pdf in batches:
            keep, state = accept_in_window(pdf["_k"].to_numpy(), pdf["_t"].to_numpy(np.int64), window_us, state)
            yield pdf.loc[keep, ATTEMPT_COLUMNS]

    schema = (
        "attempt_id bigint, chain_id bigint, transaction_hash string, block_number bigint, "
        "first_log_index bigint, published_at timestamp"
    )
    return ordered.mapInPandas(fold, schema)


def _join_with_nulls(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """A join on ``keys`` in which null equals null."""
    other = right.withColumnsRenamed({k: f"_other_{k}" for k in keys})
    joined = left.join(other, [F.col(k).eqNullSafe(F.col(f"_other_{k}")) for k in keys], how)
    return joined.drop(*[f"_other_{k}" for k in keys])


def ways_through(times: np.ndarray, end_of_first_window: int, window_us: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a stretch of one message's sends may be entered, and the last send accepted from each entry.

    Which send of the stretch is accepted first depends on what came before, but it is one in the first window
    or the next after it. Each send points to the next that would be accepted after it; doubling the pointers
    leads all of them to their last one in few steps. ``times`` is sorted.
    """
    after = np.searchsorted(times, times + window_us)
    last = np.where(after < len(times), after, np.arange(len(times)))
    while (further := last[last]).tolist() != last.tolist():
        last = further
    entries = np.unique(times[: np.searchsorted(times, end_of_first_window) + 1], return_index=True)[1]
    return times[entries], times[last[entries]]


def _first_accepted(rows: DataFrame, stretch_us: int, window_us: int) -> DataFrame:
    """(message, _stretch, _from): from when on sends of a stretch count, given all stretches of the message before it.

    Stretches are worked on apart from each other. What is left for one after the other is to choose the way through each,
    for which a sorted pass holds one stretch's ways and the time of the last accepted send.
    """
    key = [*MESSAGE_KEY, "_stretch"]

    def ways(group: pd.DataFrame) -> pd.DataFrame:
        start = int(group["_stretch"].iloc[0]) * stretch_us
        entries, exits = ways_through(np.sort(group["_t"].to_numpy(np.int64)), start + window_us, window_us)
        return group.iloc[:1][key].assign(entries=[entries], exits=[exits])

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        message, last = None, 0
        for pdf in batches:
            first = []
            for chain, tx, entries, exits in zip(pdf["_chain"], pdf["transaction_hash"], pdf["entries"], pdf["exits"]):
                if (chain, tx) != message:
                    message, last = (chain, tx), entries[0] - window_us
                k = int(np.searchsorted(entries, last + window_us))
                first.append(entries[k] if k < len(entries) else np.iinfo(np.int64).max)
                last = exits[k] if k < len(entries) else last
            yield pdf[key].assign(_from=first)

    kinds = "chain_id bigint, transaction_hash string, _stretch bigint"
    found = rows.select(*key, "_t").groupBy(*key).applyInPandas(ways, f"{kinds}, entries array<bigint>, exits array<bigint>")
    # The chain as text, so that a null among them does not turn the others to floats.
    ordered = found.withColumn("_chain", F.col("chain_id").cast("string")).repartition(*MESSAGE_KEY).sortWithinPartitions(*key)
    return ordered.mapInPandas(choose, f"{kinds}, _from bigint")


def dedup_messages(
    attempts: DataFrame, window: str = catalog.DEFAULT_DUPLICATE_WINDOW, windows_per_stretch: int = WINDOWS_PER_STRETCH
) -> DataFrame:
    """Attempts the stream keeps under its duplicate window (the rest are dropped repeats).

    Time is cut into stretches of many windows. Most messages lie in one; for the others, :func:`_first_accepted`
    finds from which send on each stretch counts. Then stretches no longer depend on each other, and a message that is sent without
    a pause spreads over many tasks. They are hash-partitioned and sorted by
    (published_at, attempt_id); a vectorised pass then streams through each
    partition carrying only (stretch, last accepted time).
    """
    ship_package(attempts.sparkSession)
    window_us = interval_micros(window)
    stretch_us = window_us * windows_per_stretch
    rows = attempts.select(*ATTEMPT_COLUMNS, F.unix_micros("published_at").alias("_t"))
    rows = rows.withColumn("_stretch", F.floor(F.col("_t") / F.lit(stretch_us)).cast("bigint"))
    several = rows.groupBy(*MESSAGE_KEY).agg(F.min("_stretch").alias("a"), F.max("_stretch").alias("b")).where("a < b")
    long = _join_with_nulls(rows, several.select(*MESSAGE_KEY), MESSAGE_KEY, "left_semi")
    key = [*MESSAGE_KEY, "_stretch"]
    counted = _join_with_nulls(rows, _first_accepted(long, stretch_us, window_us), key, "left")
    return _fold_partitions(counted.where(F.col("_from").isNull() | (F.col("_t") >= F.col("_from"))), window_us, key)


def retain_messages(
    attempts: DataFrame, as_of=None, max_age: str = catalog.DEFAULT_MAX_AGE
) -> DataFrame:
    """Rows younger than ``max_age`` at ``as_of``; a row exactly ``max_age`` old is expired.

    ``as_of`` defaults to the latest ``published_at`` of the table, read as one
    aggregate value before the filter runs.
    """
    max_us = interval_micros(max_age)
    columns = [*ATTEMPT_COLUMNS, "subject"]
    if as_of is None:
        as_of = attempts.agg(F.max("published_at")).first()[0]
        if as_of is None:
            return attempts.select(*columns)
    return attempts.where(
        F.col("published_at") > F.timestamp_micros(F.unix_micros(F.lit(as_of).cast("timestamp")) - F.lit(max_us))
    ).select(*columns)


def first_attempts(attempts: DataFrame) -> DataFrame:
    """Per message: its earliest attempt (published_at, then attempt_id) and attempt count."""
    first = F.min(
        F.struct("published_at", "attempt_id", "block_number", "first_log_index")
    ).alias("_first")
    return attempts.groupBy(*MESSAGE_KEY).agg(
        first,
        F.count(F.lit(1)).alias("attempts"),
        F.max("published_at").alias("last_attempt_at"),
    ).select(
        *MESSAGE_KEY,
        F.col("_first.block_number").alias("block_number"),
        F.col("_first.first_log_index").alias("first_log_index"),
        F.col("_first.published_at").alias("first_attempt_at"),
        F.col("_first.attempt_id").alias("first_attempt_id"),
        "attempts",
        "last_attempt_at",
    )


def pending_messages(attempts: DataFrame, acks: DataFrame, with_position: bool = True) -> DataFrame:
    """Sent messages never acknowledged, with their chain-order position (oldest block first)."""
    acked = acks.select(*MESSAGE_KEY).distinct()
    pending = first_attempts(attempts).join(acked, MESSAGE_KEY, "left_anti").select(
        *MESSAGE_KEY, "block_number", "first_log_index", "first_attempt_at"
    )
    if not with_position:
        return pending
    return with_positions(pending, ["chain_id", "block_number", "first_log_index", "transaction_hash"], {"position": 1})


def ack_latency_by_hour(attempts: DataFrame, acks: DataFrame) -> DataFrame:
    """Per chain and UTC hour of first send: messages, acked, repeats, p50 and p95 latency (ms).

    Percentiles are exact nearest-rank values. Messages are first counted per
    distinct latency (a grouped count, combined map-side, so many messages
    with the same latency cost one row); a running sum over the distinct
    latencies of each hour then gives the smallest latency whose cumulative
    count reaches the rank. No step orders all messages of an hour in one task.
    """
    first_ack = acks.groupBy(*MESSAGE_KEY).agg(F.min("acked_at").alias("_acked_at"))
    msgs = (
        attempts.groupBy(*MESSAGE_KEY)
        .agg(F.min("published_at").alias("_sent_at"), F.count(F.lit(1)).alias("_attempts"))
        .join(first_ack, MESSAGE_KEY, "left")
        .select(
            "chain_id",
            utc_hour("_sent_at").alias("hour"),
            "_attempts",
            F.floor(
                (F.unix_micros("_acked_at") - F.unix_micros("_sent_at")) / F.lit(1000)
            ).cast("bigint").alias("_latency_ms"),
        )
    )
    group = ["chain_id", "hour"]
    per_hour = msgs.groupBy(*group).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("_latency_ms").alias("acked"),
        F.sum(F.col("_attempts") - 1).cast("bigint").alias("repeats"),
    )
    per_latency = (
        msgs.where(F.col("_latency_ms").isNotNull())
        .groupBy(*group, "_latency_ms")
        .agg(F.count(F.lit(1)).alias("_k"))
        .withColumn(
            "_cum",
            F.sum("_k").over(
                Window.partitionBy(*group).orderBy("_latency_ms").rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    acked = per_hour.select(*group, "acked")
    p50_rank = F.floor((F.col("acked") * 50 + 99) / 100)
    p95_rank = F.floor((F.col("acked") * 95 + 99) / 100)
    percentiles = (
        per_latency.join(acked, group)
        .groupBy(*group)
        .agg(
            F.min(F.when(F.col("_cum") >= p50_rank, F.col("_latency_ms"))).alias("p50_ms"),
            F.min(F.when(F.col("_cum") >= p95_rank, F.col("_latency_ms"))).alias("p95_ms"),
        )
    )
    return per_hour.join(percentiles, group, "left").select(
        *group, "messages", "acked", "repeats", "p50_ms", "p95_ms"
    )


_STATE_OUTPUT = [
    "chain_id",
    "transaction_hash",
    "block_number",
    "first_log_index",
    "attempts",
    "first_attempt_at",
    "last_attempt_at",
    "ack_count",
    "first_ack_at",
    "acked",
]


def _state_delta(attempts: DataFrame, acks: DataFrame) -> DataFrame:
    per_attempt = attempts.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.struct("published_at", "attempt_id", "block_number", "first_log_index")).alias("first"),
        F.max("published_at").alias("last_attempt_at"),
    )
    per_ack = acks.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("ack_count"), F.min("acked_at").alias("first_ack_at")
    )
    return per_attempt.join(per_ack, MESSAGE_KEY, "full")


def _day(time: str) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone; -1 without a time."""
    return F.coalesce(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)), F.lit(-1)).cast("bigint")


def _not_absorbed(rows: DataFrame, absorbed: str, key: str, version: int | None) -> DataFrame:
    """``rows`` whose ``key`` no version up to ``version`` took in; reads only the ids of the days found in ``rows``."""
    if version is None:
        return rows
    days = [r["day"] for r in rows.select("day").distinct().collect()]
    ids = rows.sparkSession.read.schema(f"{key} bigint, v bigint, day bigint").parquet(absorbed)
    return rows.join(ids.where((F.col("v") <= version) & F.col("day").isin(days)).select(key), key, "left_anti")


def merge_delivery_state(state_path: str, attempts: DataFrame, acks: DataFrame) -> DataFrame:
    """Upsert per-message delivery state from send attempts and acknowledgements.

    The state table is versioned: each merge writes the ids of the attempts and
    acknowledgements it absorbs, in folders by day, and a new version of the
    state, and commits it last. Inputs whose ids an earlier version absorbed are
    skipped, so merging the same rows again changes nothing, and merging new
    rows updates counts and times of existing messages instead of adding rows.
    An id always comes with the same time, so only its own day is looked up.
    Acknowledgements that arrive before any attempt of their message are kept
    in the state and counted once the attempt arrives; until then the
    message is not reported.
    """
    from chainlog.sources.tables import commit_version, committed_versions, version_path

    spark = attempts.sparkSession
    versions = committed_versions(spark, state_path)
    last = versions[-1] if versions else None
    old = spark.read.parquet(f"{version_path(state_path, last)}/state") if versions else None
    sent_ids, ack_ids = f"{state_path}/attempt_ids", f"{state_path}/ack_ids"
    attempts = _not_absorbed(attempts.withColumn("day", _day("published_at")), sent_ids, "attempt_id", last)
    acks = _not_absorbed(acks.withColumn("day", _day("acked_at")), ack_ids, "ack_id", last)
    if old is not None and attempts.isEmpty() and acks.isEmpty():
        merged = old
    else:
        delta = _state_delta(attempts, acks)
        if old is None:
            merged = delta.select(
                *MESSAGE_KEY,
                F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                "first",
                "last_attempt_at",
                F.coalesce("ack_count", F.lit(0)).cast("bigint").alias("ack_count"),
                "first_ack_at",
            )
        else:
            d = delta.select(
                *MESSAGE_KEY,
                *[F.col(c).alias(f"d_{c}") for c in ("attempts", "first", "last_attempt_at", "ack_count", "first_ack_at")],
            )
            j = old.join(d, MESSAGE_KEY, "full")
            merged = j.select(
                *MESSAGE_KEY,
                (F.coalesce("attempts", F.lit(0)) + F.coalesce("d_attempts", F.lit(0))).cast("bigint").alias("attempts"),
                F.least("first", "d_first").alias("first"),
                F.greatest("last_attempt_at", "d_last_attempt_at").alias("last_attempt_at"),
                (F.coalesce("ack_count", F.lit(0)) + F.coalesce("d_ack_count", F.lit(0))).cast("bigint").alias("ack_count"),
                F.least("first_ack_at", "d_first_ack_at").alias("first_ack_at"),
            )
        version = (last or 0) + 1
        target = version_path(state_path, version)
        merged.write.mode("overwrite").parquet(f"{target}/state")
        for rows, key, path in ((attempts, "attempt_id", sent_ids), (acks, "ack_id", ack_ids)):
            by_day = rows.select(key, "day").hint("rebalance", "day").write.mode("overwrite").partitionBy("day")
            by_day.parquet(version_path(path, version))
        commit_version(spark, state_path, version)
        merged = spark.read.parquet(f"{target}/state")
    return merged.where(F.col("attempts") > 0).select(
        *MESSAGE_KEY,
        F.col("first.block_number").alias("block_number"),
        F.col("first.first_log_index").alias("first_log_index"),
        "attempts",
        F.col("first.published_at").alias("first_attempt_at"),
        "last_attempt_at",
        "ack_count",
        "first_ack_at",
        (F.col("ack_count") > 0).alias("acked"),
    )
