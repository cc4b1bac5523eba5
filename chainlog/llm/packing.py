"""Packing tokenised documents into training sequences of fixed length.

Only the histogram of piece lengths decides how sequences are composed. Its
configuration linear program (how often to use each combination of lengths that
fits a sequence, so that all pieces are covered by the fewest sequences) is solved
by multiplicative weights: lengths still badly covered get dear, and a knapsack
dynamic program finds the dearest combination that fits. The solution is
rounded by filling each combination with pieces of exact lengths, the last ones by
best fit.

The histogram has as many entries as a sequence has tokens, so this runs on the
driver in the same time for any number of documents. Spark then numbers the
pieces of each length, and each looks its place up by length and number.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlog.llm.text_batches import pieces as text_pieces
from chainlog.session import ship_package

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
LENGTH_CLASSES = 128
PRICING_STEPS = 1500
RANKS_PER_TASK = 250_000
KNOWN_WORDS = 250_000
_MARKS = ".,;:!?$%*#"


class _Known(dict):
    """Token ids by word. A word asked for in vain is noted in ``new``, and gets a place that its ids fill later."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> bytearray:
        self.new.append(word)
        place = self[word] = bytearray()
        return place


class WordEncoder:
    """Token ids of texts, by a tokenizer that never joins what white space parts; known words are looked up.

    The tokenizer must ignore the case of ASCII letters, and part what it normalises to a letter at the end from
    the marks after it. It must keep letters up to U+00FF together and spell each of them the same in any word.
    New words with other characters go to it in one text, with one of its special tokens between them.
    """

    def __init__(self, tokenizer_json: str, known_words: int = KNOWN_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the executor's cores run other tasks
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._break_id, special = next(iter(self._tokenizer.get_added_tokens_decoder().items()))
        self._break = special.content
        self._model = self._tokenizer.model
        self._known = _Known()
        self._letters: dict[str, bool] = {"": False}
        self._spelled = {n: self._spelling(chr(n)) for n in range(256) if chr(n).isalpha()}
        self._most = known_words

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _normal(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        return normalizer.normalize_str(text) if normalizer else text

    def _spelling(self, letter: str) -> str:
        """The letter as the model gets it."""
        return "".join(part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(self._normal(letter)))

    def _ends_in_letter(self, character: str) -> bool:
        """Whether the tokenizer sees a letter, and not a combining mark, at the end of this one."""
        if character not in self._letters:
            self._letters[character] = character.isalpha() and self._normal(character)[-1:].isalpha()
        return self._letters[character]

    def _learn(self) -> None:
        """Fill the places of all new words."""
        known, words = self._known, self._known.new
        wholes = [word.lower() if word.isascii() else word for word in words]
        stems = [whole.rstrip(_MARKS) for whole in wholes]
        stems = [stem if self._ends_in_letter(stem[-1:]) else whole for stem, whole in zip(stems, wholes)]
        marks = [whole[len(stem) :] for stem, whole in zip(stems, wholes)]
        read: dict[str, bytes] = {}
        unread = []
        for part in {*stems, *marks}:
            ids = known.get(part)
            if type(ids) is bytes:
                read[part] = ids
            elif part.isalpha() and (part.isascii() or max(part) <= "\xff"):  # one pre-token, which the model takes directly
                tokens = self._model.tokenize(part if part.isascii() else part.translate(self._spelled))
                read[part] = array("I", [token.id for token in tokens]).tobytes()
            elif self._break in part:
                read[part] = self._ids(part).tobytes()
            else:
                unread.append(part)
        for start in range(0, len(unread), 20_000):
            some = unread[start : start + 20_000]
            ids = self._ids(self._break.join(some))
            breaks = 4 * np.flatnonzero(ids == self._break_id)
            raw = ids.tobytes()
            for part, a, b in zip(some, [0, *(breaks + 4).tolist()], [*breaks.tolist(), len(raw)]):
                read[part] = raw[a:b]
        for word, stem, mark in zip(words, stems, marks):
            ids = read[stem] + read[mark] if mark else read[stem]
            known[word].extend(ids)
            known[word] = ids
        words.clear()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        known = self._known
        if known.new or len(known) > self._most:  # words are left unread where an earlier call failed
            known.clear()
            known.new.clear()
        found = [list(map(known.__getitem__, text.replace("\n", " ").split(" "))) for text in texts]
        self._learn()
        return [b"".join(own) for own in found]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, known_words: int) -> WordEncoder:
    return WordEncoder(tokenizer_json, known_words)


def tokenize(
    documents: DataFrame,
    tokenizer_path: str,
    key: str = "doc_id",
    text: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    end: int = END_OF_TEXT,
    known_words: int = KNOWN_WORDS,
) -> DataFrame:
    """(key, piece, start, length, ids): each document's tokens and an ``end`` id, cut where longer than a sequence.

    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text
    gives one piece with the end id alone. ``tokenizer_path`` is a tokenizers JSON file
    that the driver reads; its tokens must not span white space. Each task remembers the
    ids of up to ``known_words`` words: more cost memory and save time.
    """
    ship_package(documents.sparkSession)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    last, size = np.array([end], "<u4").tobytes(), 4 * sequence_tokens

    @F.arrow_udf("array<binary>")
    def cut(column: pa.Array) -> pa.Array:
        parts, ends = [], [0]
        for texts, _, _ in text_pieces(column):
            for ids in _encoder(tokenizer_json, known_words).encode([x or "" for x in texts.to_pylist()]):
                ids += last
                parts += [ids[at : at + size] for at in range(0, len(ids), size)]
                ends.append(len(parts))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(parts, pa.binary()))

    cuts = documents.select(F.col(key).alias("key"), cut.asNondeterministic()(text).alias("parts"))
    return cuts.select("key", F.posexplode("parts").alias("piece", "ids")).select(
        F.col("key").alias(key),
        "piece",
        (F.col("piece").cast("bigint") * sequence_tokens).alias("start"),
        F.expr("octet_length(ids) DIV 4").alias("length"),
        "ids",
    )


def dearest_configuration(prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many items of each size 1..len(prices) fill ``capacity`` at the greatest total price."""
    best = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        sizes = min(room, len(prices))
        totals = best[room - 1 :: -1][:sizes] + prices[:sizes]
        choice[room] = totals.argmax() + 1
        best[room] = totals[choice[room] - 1]
    used = np.zeros(len(prices), np.int64)
    room = capacity
    while room > 0 and best[room] > 0:
        used[choice[room] - 1] += 1
        room -= choice[room]
    return used


def fractional_packing(counts: np.ndarray, capacity: int, steps: int = PRICING_STEPS) -> list[tuple[np.ndarray, float]]:
    """Configurations and how often to use each to cover ``counts`` (items of size 1, 2, ...), as nearly as steps allow.

    Multiplicative weights for the covering program: an item's price falls with
    the share of its kind that is covered so far. All uses together hold as much as all items, so
    that what one kind has too little of another has too much of; rounding evens that out.
    """
    present = counts > 0
    if not present.any():
        return []
    need = np.where(present, counts, 1).astype(float)
    covered = np.zeros(len(counts))
    uses: dict[bytes, float] = {}
    rate = 0.1
    for _ in range(steps):
        lag = covered / need
        prices = np.where(present, np.exp(-(lag - lag[present].min()) / rate) / need, 0.0)
        config = dearest_configuration(prices, capacity)
        taken = config > 0
        amount = rate / 4 * (need[taken] / config[taken]).min()
        covered += amount * config
        uses[config.tobytes()] = uses.get(config.tobytes(), 0.0) + amount
    sizes = np.arange(1, len(counts) + 1)
    scale = (counts * sizes).sum() / (covered * sizes).sum()
    return [(np.frombuffer(k, np.int64), x * scale) for k, x in uses.items()]


def packing_plan(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in one sequence, number of such sequences) that hold exactly ``counts[n]`` pieces of each length n."""
    left = counts.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []
    width = -(-capacity // LENGTH_CLASSES)
    sizes = -(-np.arange(len(left)) // width)
    n_classes = -(-capacity // width)
    solution = fractional_packing(np.bincount(sizes, left, minlength=n_classes + 1)[1:], n_classes)

    def longest(low: int, high: int) -> int:
        """The greatest length in low..high with pieces left, or 0."""
        found = np.flatnonzero(left[max(low, 1) : high + 1])
        return int(found[-1]) + max(low, 1) if len(found) else 0

    def fill(classes: list[int], most: int) -> int:
        """Compose one sequence, by best fit after ``classes``, and use it up to ``most`` times."""
        room, lengths = capacity, []
        for size in classes[:-1]:
            if n := longest((size - 1) * width + 1, min(size * width, room)):
                lengths.append(n)
                left[n] -= 1
                room -= n
        while room and (n := longest(1, room)):
            lengths.append(n)
            left[n] -= 1
            room -= n
        more = min([most - 1, *(int(left[n]) // lengths.count(n) for n in set(lengths))])
        for n in lengths:
            left[n] -= more
        plan.append((tuple(lengths), more + 1))
        return more + 1

    for config, uses in sorted(solution, key=lambda x: -int(np.flatnonzero(x[0])[-1])):
        classes = np.repeat(np.arange(1, n_classes + 1), config)[::-1].tolist()
        todo = int(uses)
        while todo > 0 and longest((classes[0] - 1) * width + 1, min(classes[0] * width, capacity)):
            todo -= fill(classes, todo)
    while left.any():
        fill([], int(left.sum()))
    return plan


def pack(pieces: DataFrame, length: str = "length", sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in a sequence of at most ``sequence_tokens``.

    Lengths are 1 to ``sequence_tokens``; pieces fill each sequence from 0 without gaps. All columns
    take part in numbering equal lengths, so that a repeated task gives the same places; ``pieces`` should be a
    written table of narrow rows. Columns of the two names are replaced; an empty table stays empty.
    """
    ship_package(pieces.sparkSession)
    counts = np.zeros(sequence_tokens + 1, np.int64)
    for r in pieces.groupBy(F.col(length).alias("n")).count().collect():
        counts[r["n"]] = r["count"]
    places, next_rank, next_sequence = [], np.zeros(sequence_tokens + 1, np.int64), 0
    for lengths, n in packing_plan(counts, sequence_tokens):
        offset = 0
        for own in lengths:
            places.append((own, next_rank[own], next_sequence, offset))
            next_rank[own] += n
            offset += own
        next_sequence += n
    table = np.array(sorted(places), np.int64).reshape(-1, 4)
    first_place = np.searchsorted(table[:, 0], np.arange(sequence_tokens + 2))

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, ranks = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        at = np.zeros(len(lengths), np.int64)
        for n in np.unique(lengths):
            own = table[first_place[n] : first_place[n + 1], 1]
            mine = lengths == n
            at[mine] = first_place[n] + np.searchsorted(own, ranks[mine], "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(table[at, 2] + ranks - table[at, 1]), pa.array(table[at, 3])], names=["sequence_id", "offset"]
        )

    # Number the pieces of each length in parts, so that a length that many pieces share is spread over tasks.
    n_parts = int(counts.max()) // RANKS_PER_TASK + 1
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = pieces.select(
        F.struct(*columns).alias("row"),
        F.col(length).cast("bigint").alias("n"),
        F.pmod(F.xxhash64(*columns), F.lit(n_parts)).alias("part"),
    )
    by_length = Window.partitionBy("n").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("n", "part").count().select(
        "n", "part", F.coalesce(F.sum("count").over(by_length), F.lit(0)).alias("before")
    )
    in_part = Window.partitionBy("n", "part").orderBy("row")
    ranked = rows.withColumn("rank", F.row_number().over(in_part) - 1).join(before, ["n", "part"])
    placed = ranked.select("row", place("n", F.col("rank") + F.col("before")).alias("place"))
    return placed.select("row.*", "place.*")
