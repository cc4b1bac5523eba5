"""Removal of lines that earlier documents already hold.

A line's key is the line without white space at its ends and with A-Z in lower
case. A key found in several documents keeps its lines only in the document
with the smallest id.

The distinct keys of several documents are held, by 128-bit hash, in shards of
bounded size. Each shard is a minimal perfect hash function over its keys
with three flat arrays: a fingerprint to recognise the key, the number of
documents that hold it and the first of them. Documents send the hashes of their
lines to the shards, which look them up in the arrays; line texts are never
shuffled or joined. A shard that is asked more often than one task should answer
is copied, and each copy answers a part of the documents, so a line that a
third of all documents hold is answered by many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlog.llm.text_batches import WHITE_SPACE
from chainlog.session import materialize, ship_package

MIN_CHARS = 10
KEYS_PER_SHARD = 100_000
LOOKUPS_PER_TASK = 250_000


def line_hashes(text: str | None, min_chars: int) -> list[bytes]:
    """The 16-byte hash of each line's key; empty for a key of fewer than ``min_chars`` code points."""
    hashes = []
    for line in (text or "").split("\n"):
        key = line.strip(WHITE_SPACE)
        hashes.append(xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= min_chars else b"")
    return hashes


class PerfectHash:
    """A minimal perfect hash function: each of its n keys gets its own number from 0 to n - 1.

    Every level has a bit array of as many bits as keys are left; a key alone at
    its bit stays there and the others go on to the next level. A key's number
    is the count of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = []
        before = 0
        for bits in levels:
            self.ranks.append(before + np.cumsum(bits) - 1)
            before += int(bits.sum())

    @staticmethod
    def _bit(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (high ^ (low >> np.uint64(level % 31 + 1))) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
        mixed ^= mixed >> np.uint64(32)
        mixed = (mixed ^ low) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def over(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        """Build over distinct keys, each given as two unsigned 64-bit halves."""
        levels: list[np.ndarray] = []
        while len(high):
            bit = cls._bit(high, low, len(levels), len(high))
            alone = np.bincount(bit, minlength=len(high)) == 1
            levels.append(alone)
            left = ~alone[bit]
            high, low = high[left], low[left]
        return cls(levels)

    def number(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The number of each key; a key outside the function may get any number or -1."""
        found = np.full(len(high), -1, np.int64)
        left = np.arange(len(high))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            bit = self._bit(high[left], low[left], level, len(bits))
            here = bits[bit]
            found[left[here]] = ranks[bit[here]]
            left = left[~here]
        return found


def _occurrences(documents: DataFrame, key: str, text: str, min_chars: int) -> DataFrame:
    """(doc, high, low) once for each document and key; rows without an id take no part."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, hashes = [], []
            for doc, content in zip(batch.column("doc").to_pylist(), batch.column("text")):
                own = set(line_hashes(content.as_py(), min_chars)) - {b""}
                docs += [doc] * len(own)
                hashes += own
            halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, batch.schema.field("doc").type), pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                names=["doc", "high", "low"],
            )

    rows = documents.select(F.col(key).alias("doc"), F.col(text).alias("text")).where("doc IS NOT NULL")
    return rows.mapInArrow(hashed, f"doc {dict(rows.dtypes)['doc']}, high bigint, low bigint")


def _shard_arrays(keys: pd.DataFrame) -> pd.DataFrame:
    """One row: the shard's hash function and its arrays in the order of the keys' numbers."""
    high, low = (keys[c].to_numpy().view(np.uint64) for c in ("high", "low"))
    function = PerfectHash.over(high, low)
    order = np.argsort(function.number(high, low))
    return pd.DataFrame(
        {
            "shard": keys["shard"].iloc[:1],
            "levels": [[np.packbits(bits).tobytes() for bits in function.levels]],
            "sizes": [[len(bits) for bits in function.levels]],
            "fingerprints": [keys["low"].to_numpy()[order].tobytes()],
            "counts": [keys["n_docs"].to_numpy()[order].tobytes()],
            "first": [keys["first"].to_numpy()[order].tobytes()],
        }
    )


def _look_up(lines: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
    """The lines of one part that their documents must drop."""
    if lines.empty or shard.empty:
        return lines[["doc", "low"]].iloc[:0]
    arrays = shard.iloc[0]
    function = PerfectHash(
        [np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for b, n in zip(arrays["levels"], arrays["sizes"])]
    )
    fingerprints, counts, first = (np.frombuffer(arrays[c], np.int64) for c in ("fingerprints", "counts", "first"))
    low = lines["low"].to_numpy()
    number = function.number(lines["high"].to_numpy().view(np.uint64), low.view(np.uint64))
    repeated = (number >= 0) & (fingerprints[number] == low) & (counts[number] > 1)
    return lines.loc[repeated & (first[number] < lines["doc"].to_numpy()), ["doc", "low"]]


def _lines_to_drop(documents: DataFrame, key: str, text: str, min_chars: int) -> DataFrame:
    """(doc, dropped): the key hashes whose lines a document must lose."""
    lines = materialize(_occurrences(documents, key, text, min_chars), "line-hashes")
    repeated = materialize(
        lines.groupBy("high", "low")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc").alias("first"), F.max("doc").alias("last"))
        .where(F.col("first") < F.col("last"))
        .drop("last"),
        "repeated-lines",
    )
    n_shards = max(1, math.ceil(repeated.count() / KEYS_PER_SHARD))
    shard = F.pmod(F.col("high"), F.lit(n_shards)).alias("shard")
    arrays = materialize(
        repeated.select(shard, "high", "low", "n_docs", "first")
        .groupBy("shard")
        .applyInPandas(
            _shard_arrays,
            "shard bigint, levels array<binary>, sizes array<bigint>, fingerprints binary, counts binary, first binary",
        ),
        "line-shards",
    )
    asked = lines.select(shard, "doc", "high", "low")
    copies = asked.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / F.lit(LOOKUPS_PER_TASK)).alias("copies"))
    asked = asked.join(copies, "shard").select("shard", F.expr("pmod(xxhash64(doc, low), copies)").alias("copy"), "doc", "high", "low")
    copied = arrays.join(copies, "shard").select("*", F.expr("explode(sequence(0L, copies - 1))").alias("copy")).drop("copies")
    return (
        asked.groupBy("shard", "copy")
        .cogroup(copied.groupBy("shard", "copy"))
        .applyInPandas(_look_up, "doc bigint, low bigint")
        .groupBy("doc")
        .agg(F.collect_list("low").alias("dropped"))
    )


def drop_repeated_lines(
    documents: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS
) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, and ``n_lines`` and ``n_dropped``.

    ``key`` is a whole number. Lines shorter than ``min_chars`` code points
    (white space at the ends aside) always stay. A null text is one empty line
    and becomes empty. Rows that repeat an id count as one document. Rows without an
    id keep all lines. Columns named like the new ones are replaced.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf("struct<text: string, n_lines: bigint, n_dropped: bigint>")
    def without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, n_lines, n_dropped = [], [], []
        for content, lows in zip(texts.to_pylist(), dropped):
            content = content or ""
            lines = content.split("\n")
            n_lines.append(len(lines))
            if lows.is_valid:
                gone = {low.to_bytes(8, "little", signed=True) for low in lows.as_py()}
                lines = [x for x, h in zip(lines, line_hashes(content, min_chars)) if h[8:] not in gone]
                content = "\n".join(lines)
            kept.append(content)
            n_dropped.append(n_lines[-1] - len(lines))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
            names=["text", "n_lines", "n_dropped"],
        )

    rows = documents.select(F.struct("*").alias("row"), F.col(key).cast("bigint").alias("doc"))
    joined = rows.join(_lines_to_drop(documents.withColumn(key, F.col(key).cast("bigint")), key, text, min_chars), "doc", "left")
    done = joined.select("row", without(F.col("row").getField(text), "dropped").alias("new"))
    return done.select(
        *(
            F.col("new.text").alias(c) if c == text else F.col("row").getField(c).alias(c)
            for c in documents.columns
            if c not in ("n_lines", "n_dropped")
        ),
        "new.n_lines",
        "new.n_dropped",
    )
