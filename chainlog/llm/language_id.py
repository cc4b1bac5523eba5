"""Language identification with error-correcting output codes.

Every known language has a codeword of bits. One binary classifier per bit,
a weight for each hashed three-byte sequence, predicts that bit for a text.
Decoding compares the predicted margins with all codewords: each language's
loss is the sum of its bits' logistic losses, weighted by how reliable each
bit's classifier was on that language in training, and the least loss wins.
A text whose two best codewords are about equally near is flagged ambiguous.

Training counts sequences with Spark over a bounded sample of labelled
documents per language; only the count table (languages x ``N_BUCKETS``)
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlog.llm.text_batches import pieces, segment_sums
from chainlog.session import ship_package

N_BUCKETS = 1 << 14
SAMPLE_PER_LANGUAGE = 20_000
UNKNOWN = "und"
AMBIGUOUS_BELOW = 0.75

# ASCII letters in lower case, every other ASCII byte a space, bytes of longer characters as they are.
_FOLD = np.array([b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """Codewords (+1/-1) by language and bit, sequence weights by bit, and each bit's reliability by language."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray


def codewords(n_languages: int, seed: int = 7) -> np.ndarray:
    """A +1/-1 codeword per language.

    Up to five languages get the exhaustive code, which has every way of
    splitting them in two; more get the random code, of several, whose closest
    two words and columns lie farthest apart.
    """
    if n_languages <= 5:
        columns = range(1, max(2, 2 ** (n_languages - 1)))
        return np.array([[1 if (c << 1) >> k & 1 else -1 for c in columns] for k in range(n_languages)], np.int8)
    rng, n_bits = np.random.default_rng(seed), int(np.ceil(10 * np.log2(n_languages)))
    best, best_distance = None, -1
    for _ in range(50):
        code = rng.choice(np.array([-1, 1], np.int8), (n_languages, n_bits))
        if (np.abs(code.sum(axis=0)) == n_languages).any():
            continue
        agreement = code.astype(int) @ code.T
        distance = (n_bits - agreement[~np.eye(n_languages, dtype=bool)].max()) // 2
        if distance > best_distance:
            best, best_distance = code, distance
    return best


def sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the three-byte sequences of each text, runs of non-letters taken as one space."""
    folded = _FOLD[data]
    keep = np.ones(len(folded), bool)
    keep[1:] = (folded[1:] != 32) | (folded[:-1] != 32)
    keep[offsets[:-1][offsets[:-1] < len(folded)]] = True  # what a text gives must not depend on the one before it
    before = np.concatenate([[0], np.cumsum(keep)])
    folded, starts = folded[keep].astype(np.uint32), before[offsets]
    if len(folded) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    code = folded[:-2] | folded[1:-1] << np.uint32(8) | folded[2:] << np.uint32(16)
    code *= np.uint32(2654435761)
    inside = np.ones(len(code), bool)
    ends = starts[1:]
    for back in (1, 2):  # a sequence must not reach into the next text
        at = ends - back
        inside[at[(at >= starts[:-1]) & (at < len(code))]] = False
    kept = np.concatenate([[0], np.cumsum(inside)])
    return (code[inside] >> np.uint32(32 - 14)).astype(np.int64), kept[np.minimum(starts, len(code))]


def _margins(texts: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per text and bit: the summed weights over the square root of their number, so long texts are surer."""
    buckets, starts = sequences(texts, offsets)
    n = np.maximum(np.diff(starts), 1)
    return np.stack([segment_sums(w[buckets], starts) / np.sqrt(n) for w in weights], axis=1)


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column("language").to_pylist(), object)
        at = 0
        for texts, data, offsets in pieces(batch.column("text")):
            buckets, starts = sequences(data, offsets)
            own = np.repeat(languages[at : at + len(texts)], np.diff(starts))
            at += len(texts)
            for language in set(own):
                counts.setdefault(language, np.zeros(N_BUCKETS, np.int64))
                counts[language] += np.bincount(buckets[own == language], minlength=N_BUCKETS)
    for language, row in counts.items():
        seen = np.flatnonzero(row)
        yield pa.RecordBatch.from_pydict({"language": [language] * len(seen), "bucket": seen, "n": row[seen]})


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` rows of each language at most, chosen by a hash of the row's key."""
    sizes = {r["language"]: r["count"] for r in labelled.groupBy("language").count().collect()}
    if not sizes:
        return labelled.where(F.lit(False))
    shares = F.create_map(*(F.lit(x) for k, n in sorted(sizes.items()) for x in (k, min(1.0, per_language / n))))
    place = F.pmod(F.xxhash64("key"), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return labelled.where(place < F.element_at(shares, F.col("language")))


def train_language_model(
    labelled: DataFrame,
    key: str | Column = "doc_id",
    text: str | Column = "text",
    language: str | Column = "lang",
    per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Learn the bit classifiers from the rows of ``labelled`` that have a language and a text.

    At most about ``per_language`` documents of each language are read, chosen
    by a hash of ``key``. A table without labels gives a model that knows no
    language and answers ``und``.
    """
    ship_package(labelled.sparkSession)
    as_column = lambda c: F.col(c) if isinstance(c, str) else c
    rows = labelled.select(
        as_column(key).alias("key"), as_column(text).alias("text"), as_column(language).alias("language")
    ).where(F.col("language").isNotNull() & F.col("text").isNotNull())
    rows = _sample(rows, per_language).select("language", "text")
    counted = (
        rows.mapInArrow(_count_sequences, "language string, bucket bigint, n bigint")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .groupBy("language")
        .agg(F.collect_list("bucket").alias("bucket"), F.collect_list("n").alias("n"))
        .orderBy("language")
        .collect()
    )
    languages = [r["language"] for r in counted]
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, N_BUCKETS)), np.zeros((0, 0)))
    shares = np.full((len(languages), N_BUCKETS), 0.5)
    for k, r in enumerate(counted):
        shares[k, r["bucket"]] += r["n"]
    shares /= shares.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    weights = np.zeros((code.shape[1], N_BUCKETS), np.float32)
    for bit, side in enumerate(code.T):
        if (side > 0).any() and (side < 0).any():
            weights[bit] = np.log(shares[side > 0].mean(axis=0)) - np.log(shares[side < 0].mean(axis=0))
    model = LanguageModel(languages, code, weights, np.full(code.shape, 1 / code.shape[1]))
    return LanguageModel(languages, code, weights, _reliability(rows, model))


def _reliability(rows: DataFrame, model: LanguageModel) -> np.ndarray:
    """How often each bit is right on each language's sample, scaled to sum to 1 over the bits."""
    known = {language: k for k, language in enumerate(model.languages)}

    def right_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right, n = np.zeros(model.codewords.shape), np.zeros(len(known))
        for batch in batches:
            own = np.array([known[x] for x in batch.column("language").to_pylist()], int)
            at = 0
            for texts, data, offsets in pieces(batch.column("text")):
                k = own[at : at + len(texts)]
                at += len(texts)
                np.add.at(right, k, _margins(data, offsets, model.weights) * model.codewords[k] > 0)
                np.add.at(n, k, 1)
        k, bit = np.indices(right.shape).reshape(2, -1)
        yield pa.RecordBatch.from_pydict({"k": k, "bit": bit, "right": right.ravel(), "n": n[k]})

    share = np.full(model.codewords.shape, 0.5)
    measured = (
        rows.mapInArrow(right_bits, "k bigint, bit bigint, right double, n double")
        .groupBy("k", "bit")
        .agg((F.sum("right") / F.greatest(F.sum("n"), F.lit(1.0))).alias("share"))
    )
    for r in measured.collect():
        share[r["k"], r["bit"]] = max(r["share"], 0.01)
    return share / share.sum(axis=1, keepdims=True)


def decode(margins: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """(index of the nearest codeword, its share of the likelihood over all codewords)."""
    loss = np.stack(
        [(np.logaddexp(0, -margins * word) * own).sum(axis=1) for word, own in zip(model.codewords, model.reliability)],
        axis=1,
    ) * model.codewords.shape[1]
    likelihood = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return loss.argmin(axis=1), 1 / likelihood.sum(axis=1)


def identify_language(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A null text and one without a letter get ``und``, score 0. Columns of these
    names in the input are replaced; all others stay. Long texts are read whole.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf("struct<lang_pred: string, score: double, ambiguous: boolean>")
    def predicted(column: pa.Array) -> pa.Array:
        languages: list[str] = []
        scores: list[np.ndarray] = []
        for texts, data, offsets in pieces(column):
            ascii_letters = segment_sums(((data | 32) >= 97) & ((data | 32) <= 122), offsets)
            lettered = np.array(
                [n > 0 or any(map(str.isalpha, texts[i].as_py() or "")) for i, n in enumerate(ascii_letters)], bool
            )
            if model.languages:
                best, score = decode(_margins(data, offsets, model.weights), model)
            else:
                best, score, lettered = np.zeros(len(texts), int), np.zeros(len(texts)), lettered & False
            languages += [model.languages[k] if known else UNKNOWN for k, known in zip(best, lettered)]
            scores.append(np.where(lettered, score, 0.0))
        score = np.concatenate([np.zeros(0), *scores])
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(score), pa.array(score < AMBIGUOUS_BELOW)],
            names=["lang_pred", "score", "ambiguous"],
        )

    found = predicted.asNondeterministic()(F.col(text))  # so that a later filter does not run it twice
    return documents.select(F.struct("*").alias("row"), found.alias("found")).select(
        *(F.col("row").getField(c).alias(c) for c in documents.columns if c not in ("lang_pred", "score", "ambiguous")),
        "found.*",
    )
