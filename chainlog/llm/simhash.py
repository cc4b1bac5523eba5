"""Near-duplicate documents by SimHash fingerprints of word shingles.

Two fingerprints are linked when they differ in at most ``max_distance`` bits
(3 or fewer). Links are found by meeting in the middle: every distinct
fingerprint stands for all its variants within half the distance, and two
fingerprints that share a variant are candidates, checked by their exact
distance.

For distance 3, the halves are 1 and 2. Two fingerprints 3 (or 1) bits apart differ in
the parity of their set bits, so only those of odd parity need variants of two
flipped bits. And of three differing bits two lie in the same half of the word, so
only pairs within a half are flipped: 1,057 variants or 65 in place of 2,081.

Variants are dealt out by their leading bits. As most variants of a fingerprint have the same
leading bits as itself, it is sent once to each such address and the variants are
made there, which moves some tens of rows per fingerprint in place of a
thousand. Each address returns a spanning forest of its links, never all pairs,
and connected components over these give the groups.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlog.functions.graph import connected_components
from chainlog.session import materialize, ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
VARIANTS_PER_TASK = 2_000_000
_BITS = 64
_HALF = 32


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text: bit b is set if it is set in over half of the shingles' hashes.

    Words are parted by ASCII white space and A-Z is lower-cased. Fewer words than a
    shingle has make one shingle; no word gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - words_per_shingle + 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[len(words) - n :].tolist())], np.uint64
    )
    set_bits = np.zeros(_BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, _BITS)
        set_bits += (np.ones(len(bits), np.float32) @ bits.astype(np.float32)).astype(np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > n, bitorder="little").tobytes(), "little")


def flips(max_distance: int, odd: bool, bits: range | None = None) -> list[tuple[int, ...]]:
    """The sets of bits that a fingerprint of this parity flips to make its variants."""
    bits = bits or range(_BITS)
    most = max_distance - max_distance // 2 if odd or max_distance % 2 == 0 else max_distance // 2
    pairs = [p for p in combinations(bits, 2) if p[0] // _HALF == p[1] // _HALF] if most == 2 else []
    return [(), *((b,) for b in bits if most), *pairs]


def _mask(bits: tuple[int, ...]) -> int:
    return sum(1 << b for b in bits)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least node of the component of each of n nodes, over the edges a[i]-b[i]."""
    root = np.arange(n)
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while (root != root[root]).any():
            root = root[root]


def _collide(address: int, address_bits: int, own: np.ndarray, part: int, parts: int, max_distance: int) -> np.ndarray:
    """Links among the fingerprints at one address, as rows (fingerprint, least linked fingerprint).

    Only variants whose remainder by ``parts`` is ``part`` are looked at.
    """
    low = range(_BITS - address_bits)
    shift = np.uint64(_BITS - address_bits)
    odd = np.bitwise_count(own) % 2 == 1
    flipped = (own >> shift) ^ np.uint64(address) if address_bits else np.zeros(len(own), np.uint64)
    used = np.bitwise_count(flipped)
    variants, owners, weights = [], [], []
    for parity in (False, True):
        for n_used in range(3):
            members = np.flatnonzero((odd == parity) & (used == n_used))
            if not len(members):
                continue
            for mine in flips(max_distance, parity, low) if n_used == 0 else [(), *((b,) for b in low)]:
                if n_used and len(mine) + n_used > 1:
                    # One leading bit is flipped already: only an odd one flips another, in the same half.
                    if not (parity and max_distance == 3) or len(mine) + n_used > 2 or (mine and mine[0] < _HALF):
                        continue
                variant = own[members] ^ np.uint64(_mask(mine)) ^ (flipped[members] << shift if address_bits else np.uint64(0))
                here = slice(None) if parts == 1 else (variant * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(parts) == part
                variants.append(variant[here])
                owners.append(members[here].astype(np.int32))
                weights.append(np.full(len(variants[-1]), len(mine) + n_used, np.int8))
    variant, owner, weight = map(np.concatenate, (variants, owners, weights))
    order = np.argsort(variant)
    variant, owner, weight = variant[order], owner[order], weight[order]
    same = variant[1:] == variant[:-1]
    shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    variant, owner, weight = variant[shared], owner[shared], weight[shared]
    if not len(variant):
        return np.zeros((0, 2), np.uint64)
    # Of those that meet at a variant, one within the smaller half is near enough to each of the others.
    order = np.lexsort((weight, variant))
    variant, owner, weight = variant[order], owner[order], weight[order]
    first = np.concatenate([[True], variant[1:] != variant[:-1]])
    centre = np.flatnonzero(first)[np.cumsum(first) - 1]
    a, b = owner[centre], owner
    linked = (a != b) & (np.bitwise_count(own[a] ^ own[b]) <= max_distance)
    root = _roots(len(own), a[linked], b[linked])
    child = np.flatnonzero(root != np.arange(len(own)))
    return np.stack([own[child], own[root[child]]], axis=1)


def linked_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (src, dst) that connect all fingerprints within ``max_distance`` bits of one another.

    ``fingerprints`` has one bigint column ``fingerprint`` of distinct values. The links form a
    forest per address: any two near fingerprints are connected, directly or
    through others that are linked in turn.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0, 1, 2 or 3")
    most = {odd: len(flips(max_distance, odd)) for odd in (False, True)}
    total = fingerprints.count() * (most[False] + most[True]) / 2
    n_bits = min(20, max(0, math.ceil(math.log2(max(1.0, total / VARIANTS_PER_TASK)))) + 4)
    top = range(_BITS - n_bits, _BITS)
    shift = _BITS - n_bits
    masks = {odd: F.array(*(F.lit(_mask(bits) >> shift) for bits in flips(max_distance, odd, top))) for odd in (False, True)}
    own = F.shiftrightunsigned("fingerprint", shift)
    sent = fingerprints.select(
        "fingerprint",
        F.explode(F.when(F.bit_count("fingerprint") % 2 == 1, masks[True]).otherwise(masks[False])).alias("mask"),
    ).select("fingerprint", own.bitwiseXOR(F.col("mask")).alias("address"))
    # An address with many fingerprints is worked on in parts, each with its share of the variants.
    parts = (
        fingerprints.groupBy(own.alias("address"))
        .agg(F.ceil(F.count(F.lit(1)) * F.lit(max(most.values()) / VARIANTS_PER_TASK)).alias("parts"))
        .where("parts > 1")
    )
    sent = (
        sent.join(parts, "address", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1).cast("bigint")))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    )

    def collide(group: pd.DataFrame) -> pd.DataFrame:
        address, part, parts = (int(group[c].iloc[0]) for c in ("address", "part", "parts"))
        links = _collide(address, n_bits, group["fingerprint"].to_numpy().view(np.uint64), part, parts, max_distance)
        return pd.DataFrame(links.view(np.int64), columns=["src", "dst"])

    return sent.groupBy("address", "part").applyInPandas(collide, "src bigint, dst bigint")


def near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words_per_shingle: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """(key, fingerprint, component_id) for each row of ``documents``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest key
    reachable over links, the row's own included. Texts without words (null,
    empty) have fingerprint 0 and are linked like any others. Repeated rows
    come out as often as they come in. Other columns are not read.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint(x.as_py(), words_per_shingle) for x in texts], np.uint64)
        return pa.array(values.view(np.int64))

    rows = materialize(documents.select(F.col(key).alias("key"), hashed(text).alias("fingerprint")), "fingerprints")
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("key").alias("least")), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_distance))
    grouped = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    components = grouped.join(least, "root").select("fingerprint", "component_id")
    return rows.join(components, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
