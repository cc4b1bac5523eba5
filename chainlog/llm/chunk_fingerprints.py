"""Document fingerprints from content-defined chunks.

A rolling gear hash over the last 16 bytes decides where a text is cut, so the
same passage is cut at the same places wherever it stands, and an insertion changes
only the chunks around it. Cuts are normalised: before the normal length
a boundary must fulfil a stricter mask, after it a looser one, which keeps chunk lengths close
together. A fingerprint is the set of chunk digests with the bytes that each
covers; how much of one text another contains is the share of bytes in common digests.
"""

from __future__ import annotations

import base64
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlog.llm.text_batches import pieces
from chainlog.session import ship_package

WINDOW = 16
LEAST, NORMAL, MOST = 16, 48, 192
STRICT_BITS, LOOSE_BITS = 7, 5
ROWS_PER_BUCKET = 50_000
MOST_BUCKETS = 10_000

# One random 32-bit number per byte value.
_GEAR = np.array([xxhash.xxh32_intdigest(bytes([b]), 0) for b in range(256)], np.uint32)
_ENTRY = np.dtype([("digest", "<u4"), ("n_bytes", "<u4")])


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """For each byte, the gear hash of the 16 bytes that end with it (fewer at the beginning)."""
    hashes = _GEAR[data]
    reach = 1
    while reach < WINDOW:  # each round doubles the bytes that a hash covers
        longer = hashes.copy()
        longer[reach:] += hashes[:-reach] << np.uint32(reach)
        hashes, reach = longer, 2 * reach
    return hashes


def chunk_ends(start: int, end: int, strict: list[int], loose: list[int]) -> list[int]:
    """Where the text at start..end is cut, given all places that fulfil each mask, in order."""
    ends = []
    while start < end:
        for places, low, high in ((strict, start + LEAST, start + NORMAL), (loose, start + NORMAL, start + MOST)):
            at = bisect_left(places, low)
            if at < len(places) and places[at] < high:
                start = places[at]
                break
        else:
            start += MOST
        ends.append(min(start, end))
        start = ends[-1]
    return ends


def _fingerprints(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    top = gear_hashes(data)
    strict = (np.flatnonzero(top >> np.uint32(32 - STRICT_BITS) == 0) + 1).tolist()
    loose = (np.flatnonzero(top >> np.uint32(32 - LOOSE_BITS) == 0) + 1).tolist()
    raw, found = data.tobytes(), []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        n_bytes: dict[int, int] = {}
        for stop in chunk_ends(start, end, strict, loose):
            digest = xxhash.xxh32_intdigest(raw[start:stop])
            n_bytes[digest] = n_bytes.get(digest, 0) + stop - start
            start = stop
        entries = np.array(sorted(n_bytes.items()), _ENTRY)
        found.append(base64.b64encode(entries.tobytes()).decode())
    return found


def text_fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text: base64 of its sorted (digest, bytes) pairs; '' for a null or empty text."""

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([x for _, data, offsets in pieces(texts) for x in _fingerprints(data, offsets)], pa.string())

    return fingerprint.asNondeterministic()(text)  # so that it runs once, however often its result is used


def contained_share(fingerprint: str, other: str) -> float:
    """The share (0 to 1) of the first text's bytes that lie in chunks which the other has as well.

    1 for two empty texts, 0 if only the first is empty.
    """
    if fingerprint == other:
        return 1.0
    own, its = (np.frombuffer(base64.b64decode(x), _ENTRY) for x in (fingerprint, other))
    if not len(own):
        return 0.0
    _, a, b = np.intersect1d(own["digest"], its["digest"], assume_unique=True, return_indices=True)
    return float(np.minimum(own["n_bytes"][a], its["n_bytes"][b]).sum() / own["n_bytes"].sum())


def containment(fingerprint: str | Column, other: str | Column) -> Column:
    """``contained_share`` of two fingerprint columns."""

    @F.arrow_udf("double")
    def share(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([contained_share(x or "", y or "") for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return share(fingerprint, other)


def with_next(documents: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``documents`` with ``next``: a struct of ``columns`` of the row with the next greater ``key``.

    The last row's next is the first row; a single row's is itself. Rows of equal keys follow each other in
    the order of a hash of their columns; null keys come first. ``key`` is a whole number. Rows are cut into ranges
    of about equal size, and each range also gets the first row of the range after it, so no task
    sorts more than one range.
    """
    spark = documents.sparkSession
    ship_package(spark)
    order = F.coalesce(F.col(key).cast("bigint"), F.lit(-(2**63)))
    n_rows = documents.count()
    n_ranges = min(MOST_BUCKETS, max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_rows // ROWS_PER_BUCKET))
    places = [i / n_ranges for i in range(n_ranges)]
    starts = documents.agg(F.percentile_approx(order, places, 20 * n_ranges).alias("x"), F.min(order).alias("least")).first()
    firsts = np.array(sorted({starts["least"], *(starts["x"] or [])} - {None}), np.int64)

    @F.arrow_udf("array<struct<range: bigint, ahead: boolean>>")
    def ranges(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy(zero_copy_only=False)
        own = np.searchsorted(firsts, keys, "right") - 1
        first = firsts[own] == keys
        return pa.array(
            [
                [{"range": r, "ahead": False}] + [{"range": (r - 1) % len(firsts), "ahead": True}] * f
                for r, f in zip(own.tolist(), first.tolist())
            ],
            pa.list_(pa.struct([("range", pa.int64()), ("ahead", pa.bool_())])),
        )

    dealt = documents.select(F.struct("*").alias("row"), order.alias("order")).select(
        "row", "order", F.xxhash64("row").alias("tie"), F.inline(ranges("order"))
    )
    in_range = Window.partitionBy("range").orderBy("ahead", "order", "tie")
    # The whole row leads: a struct made of some columns would be shuffled beside it.
    found = dealt.select("ahead", "row", F.lead("row").over(in_range).alias("following")).where(~F.col("ahead"))
    return found.select(
        *(F.col("row").getField(c).alias(c) for c in documents.columns if c != "next"),
        F.struct(*(F.col("following").getField(c).alias(c) for c in columns)).alias("next"),
    )
