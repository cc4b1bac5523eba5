"""Quality rules for documents, with a language model's perplexity as one of them.

The model is a modified Kneser-Ney model of five-byte sequences for each language, with upper and lower case and all marks
kept apart. It has an entry for every sequence in the corpus and so grows with it. No task and not the driver holds it whole:
documents lie in blocks, each block asks for the sequences it has, sorted and once each, and Spark joins these with the model.
Blocks are stored bucketed, so that answers come to them and texts are not shuffled.

A document is rejected when its perplexity lies outside its language's band: far above, it does not read like
the language; far below, it repeats itself. Surprise is counted per letter, so that marks strewn
between words add to it and never dilute it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlog.llm.blocks import BlockNumbers, store_blocks
from chainlog.llm.text_batches import WHITE_SPACE, pieces, segment_sums, utf8
from chainlog.session import materialize, ship_package

ORDER = 5
BLOCK_BYTES = 32 << 20
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SPREADS_BELOW = 5.0
SPREADS_ABOVE = 3.5
LEAST_SPREAD = 0.2

# A sequence is a number: its bytes, and above them the lowest bits of its language's hash.
_LANGUAGE_BITS = 23
_LANGUAGE = ((1 << _LANGUAGE_BITS) - 1) << 8 * ORDER


def byte_sequences(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte of the texts the number of the sequence that ends with it; line breaks stand before a text."""
    before = ORDER - 1
    padded = np.concatenate([np.zeros(before, np.uint8), data])
    codes = np.zeros(len(data), np.int64)
    for k in range(ORDER):
        codes = codes << 8 | padded[k : k + len(data)]
    for k in range(before):  # the first bytes of a text must not see the one before it
        at = offsets[:-1] + k
        at = at[at < offsets[1:]]
        own = (1 << 8 * (k + 1)) - 1
        codes[at] = codes[at] & own | int.from_bytes(b"\n" * ORDER, "big") & ~own
    return codes


def _into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number blocks of about ``BLOCK_BYTES`` of text in the order of rows; they differ between tasks."""
    blocks = BlockNumbers(BLOCK_BYTES)
    for batch in batches:
        numbers = [blocks.next(size) for size in np.diff(utf8(batch.column("text"))[1]).tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), *batch.columns], names=["block", *batch.schema.names])


def _sequences(texts: pa.Array, languages: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(sequences with their languages, bytes, offsets, numbers of the texts) of some texts at a time."""
    at = 0
    for some, data, offsets in pieces(texts):
        own = languages[at : at + len(some)]
        yield byte_sequences(data, offsets) | np.repeat(own, np.diff(offsets)), data, offsets, np.arange(at, at + len(some))
        at += len(some)


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name).combine_chunks()
    return pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column


def _distinct(rows: pa.Table) -> pa.Table:
    """The different sequences of a block and how often it has each."""
    found, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for codes, *_ in _sequences(_column(rows, "text"), _column(rows, "language").to_numpy()):
        own, n = np.unique(codes, return_counts=True)
        found.append(own)
        counts.append(n)
    codes, place = np.unique(np.concatenate(found), return_inverse=True)
    n = np.bincount(place, np.concatenate(counts), len(codes)).astype(np.int64)
    block = rows.column("block")[0].as_py()
    return pa.table({"block": np.full(len(codes), block), "sequence": codes, "n": n})


def _shorter(order: int) -> Column:
    """``sequence`` with only its last ``order`` bytes."""
    return F.col("sequence").bitwiseAND(F.lit(_LANGUAGE | (1 << 8 * order) - 1))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """(sequence, log_probability) of the last byte after the ones before it, from (sequence, n) of the longest sequences.

    The count of a shorter sequence is the number of different bytes seen before it. Each order takes a
    discount off its counts, which depends on how many sequences were seen once, twice and so on, and gives it to the next shorter one.
    """
    by_order = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):
        longer = by_order[order + 1]
        by_order[order] = longer.groupBy(_shorter(order).alias("sequence")).agg(F.count(F.lit(1)).alias("n"))
    language = F.col("sequence").bitwiseAND(F.lit(_LANGUAGE))
    shorter = None
    for order in range(1, ORDER + 1):
        own = by_order[order].withColumn("language", language)
        seen = [F.greatest(F.count_if(F.col("n") == k), F.lit(1)) for k in (1, 2, 3, 4)]
        y = seen[0] / (seen[0] + 2 * seen[1])
        off = [F.greatest(F.lit(0.1), F.least(F.lit(float(k)), k - (k + 1) * y * seen[k] / seen[k - 1])) for k in (1, 2, 3)]
        discounts = own.groupBy("language").agg(F.array(*off).alias("off"))
        # A context has at most 256 next bytes.
        context = Window.partitionBy("language", F.shiftright(_shorter(order).bitwiseXOR(F.col("language")), 8))
        # One row per language; a shuffle by language would put each in one task.
        own = own.join(F.broadcast(discounts), "language").withColumn("off", F.col("off")[F.least(F.col("n"), F.lit(3)).cast("int") - 1])
        total, given = F.sum("n").over(context), F.sum("off").over(context)
        own = own.select("sequence", ((F.col("n") - F.col("off")) / total).alias("p"), (given / total).alias("rest"))
        if shorter is None:
            shorter = own.select("sequence", (F.col("p") + F.col("rest") / 256).alias("p"))
            continue
        less = shorter.select(F.col("sequence").alias("_shorter"), F.col("p").alias("_p"))
        own = own.join(less, _shorter(order - 1) == F.col("_shorter"))
        shorter = own.select("sequence", (F.col("p") + F.col("rest") * F.col("_p")).alias("p"))
    return shorter.select("sequence", F.log("p").alias("log_probability"))


@dataclass
class TextCounts:
    """Counts of one text: words, code points in words, marks of ``SYMBOLS``, repeated lines and repeated words."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def count_text(text: str | None) -> TextCounts:
    """Words are parted by ASCII white space.

    A repeated line holds a word and equals an earlier one. A repeated word stands in a window of three
    words that occurs more than once in the text.
    """
    text = text or ""
    words = text.encode().split()
    repeated = 0
    if len(words) > 3:
        hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        mix = hashes[:-2] * np.uint64(0x9E3779B97F4A7C15) + (hashes[1:-1] ^ hashes[:-2] >> np.uint64(29))
        mix = mix * np.uint64(0xBF58476D1CE4E5B9) + (hashes[2:] ^ mix >> np.uint64(32))
        order = np.argsort(mix)
        same = mix[order][1:] == mix[order][:-1]
        if same.any():
            twice = np.zeros(len(mix) + 2, bool)
            first = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
            for k in range(3):
                twice[first + k] = True
            repeated = int(twice.sum())
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return TextCounts(
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


_MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, surprise double"


def _measured(rows: pa.Table, known: pa.Table) -> pa.Table:
    """Counts and surprise per letter of a block's texts, given the log-probabilities of its sequences."""
    sequences, logs = (_column(known, c).to_numpy() for c in ("sequence", "log_probability"))
    order = np.argsort(sequences)
    sequences, logs = sequences[order], logs[order]
    texts = _column(rows, "text")
    surprise = np.zeros(len(texts))
    for codes, data, offsets, own in _sequences(texts, _column(rows, "language").to_numpy()):
        letters = (((data | 32) >= 97) & ((data | 32) <= 122)) | (data >= 192)
        total = -segment_sums(logs[np.searchsorted(sequences, codes)], offsets) if len(codes) else np.zeros(len(own))
        surprise[own] = total / np.maximum(segment_sums(letters.astype(np.int64), offsets), 1)
    counts = [count_text(x.as_py()) for x in texts]
    names = [x.split(" ")[0] for x in _MEASURES.split(", ")]
    columns = [*(pa.array([getattr(c, n) for c in counts], pa.int64()) for n in names[:-1]), pa.array(surprise)]
    return pa.table([rows.column("key"), rows.column("language"), *columns], names=["key", "language", *names])


def measure_texts(rows: DataFrame) -> DataFrame:
    """(key, language, counts, surprise) of each row (key, language, text), the language being a number below the bytes of a sequence."""
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    blocked = rows.select("key", "language", "text").mapInArrow(_into_blocks, f"block bigint, key {kinds['key']}, language bigint, text string")
    blocks = store_blocks(blocked, "text_blocks")
    wanted = materialize(blocks.groupBy("block").applyInArrow(_distinct, "block bigint, sequence bigint, n bigint"), "sequences")
    model = kneser_ney(materialize(wanted.groupBy("sequence").agg(F.sum("n").alias("n")), "sequence-counts"))
    known = wanted.select("block", "sequence").join(model, "sequence").select("block", "sequence", F.col("log_probability").cast("float"))
    found = blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        _measured, f"key {kinds['key']}, language bigint, {_MEASURES}"
    )
    return materialize(found, "text-measures")


def judge_quality(
    documents: DataFrame, key: str = "doc_id", text: str = "text", language: str | Column = "lang"
) -> DataFrame:
    """(key, counts, base_failed, surprise, kept) for each row of ``documents``.

    ``base_failed``: fewer than ``LEAST_WORDS`` words, or more than half of them repeated. Other
    documents are kept if their surprise, the logarithm of their perplexity per letter, is within their language's band around
    the median. As chance moves short texts more, deviations are multiplied by the root of the number of words; the band
    reaches ``SPREADS_BELOW`` of their quartile distances down and ``SPREADS_ABOVE`` up.
    Rows without a language form one of their own. A null or empty text has no words. Other columns are not read.
    """
    ship_package(documents.sparkSession)
    own_language = F.coalesce(F.col(language) if isinstance(language, str) else language, F.lit(""))
    number = F.shiftleft(F.xxhash64(own_language).bitwiseAND(F.lit((1 << _LANGUAGE_BITS) - 1)), 8 * ORDER)
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), number.alias("language"))
    too_poor = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    found = measure_texts(rows).withColumn("base_failed", too_poor)
    judged = found.where(~F.col("base_failed"))
    middles = judged.groupBy("language").agg(F.percentile_approx("surprise", 0.5, 1000).alias("middle"))
    deviation = (F.col("surprise") - F.col("middle")) * F.sqrt("n_words")
    bands = (
        judged.join(F.broadcast(middles), "language")
        .groupBy("language", "middle")
        .agg(F.percentile_approx(deviation, [0.25, 0.75], 1000).alias("q"))
        .select("language", "middle", F.greatest(F.lit(LEAST_SPREAD), F.col("q")[1] - F.col("q")[0]).alias("spread"))
    )
    inside = deviation.between(-SPREADS_BELOW * F.col("spread"), SPREADS_ABOVE * F.col("spread"))
    return found.join(F.broadcast(bands), "language", "left").select(
        F.col("key").alias(key),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "surprise",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"),
    )
