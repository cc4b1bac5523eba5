"""Byte-level BPE encoding and decoding with a vocabulary of ranks.

The vocabulary becomes a sentencepiece BPE model without any training: each byte is
written as a letter of its own, each token is a piece scored by its negative
rank, so that the pair of the lowest rank is merged first, and texts are not normalised.
Texts are split into pre-tokens by a pattern; the model encodes each distinct pre-token once.
Decoding maps ids back to the tokens' bytes.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chainlog.llm.text_batches import pieces

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_PRETOKENS = 200_000
LONGEST_KNOWN = 64

# Byte b is written as the letter U+0100 + b: none is white space or a mark that the model treats specially.
_FIRST_LETTER = 0x100


def read_ranks(path: str) -> bytes:
    """The content of a rank file: one token per line, base64 of its bytes and its rank."""
    return Path(path).read_bytes()


@lru_cache(maxsize=1)
def tokens_by_rank(ranks: bytes) -> list[bytes]:
    """The bytes of each token; ranks must run from 0 without gaps."""
    found = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
    return [found[k] for k in range(len(found))]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ids are the tokens' ranks, followed by one unknown piece."""
    from sentencepiece import sentencepiece_model_pb2 as format

    model = format.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join(chr(_FIRST_LETTER + b) for b in token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=format.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = format.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encodes texts to ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        import regex
        from sentencepiece import SentencePieceProcessor

        self.tokens = tokens_by_rank(ranks)
        self._model = SentencePieceProcessor(model_proto=sentencepiece_model(self.tokens))
        self._split = regex.compile(pattern).findall
        self._letters = {b: _FIRST_LETTER + b for b in range(256)}
        # A pre-token that is a token is that token, even if no series of merges leads to it.
        self._whole = {token: np.array([k], "<u4").tobytes() for k, token in enumerate(self.tokens)}
        self._known: dict[str, bytes] = {}

    def _learn(self, new: list[str]) -> dict[str, bytes]:
        raw = [x.encode() for x in new]
        learned = {x: self._whole[b] for x, b in zip(new, raw) if b in self._whole}
        rest = [(x, b.decode("latin-1").translate(self._letters)) for x, b in zip(new, raw) if b not in self._whole]
        for start in range(0, len(rest), 10_000):
            some = rest[start : start + 10_000]
            for (x, _), ids in zip(some, self._model.encode([letters for _, letters in some], num_threads=1)):
                learned[x] = array("I", ids).tobytes()
        return learned

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self._split(text) for text in texts]
        pretokens = set().union(*split)
        if len(self._known) + len(pretokens) > KNOWN_PRETOKENS:
            self._known.clear()
        learned = self._learn([x for x in pretokens if x not in self._known])
        self._known.update(learned)
        encoded = [b"".join(map(self._known.__getitem__, own)) for own in split]
        for x in learned:
            if len(x) > LONGEST_KNOWN:
                del self._known[x]
        return encoded


@lru_cache(maxsize=1)
def _encoder(ranks: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(ranks, pattern)


def encode(text: str | Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The ids of ``text``, without special tokens, as binary little-endian unsigned 32-bit integers.

    ``ranks`` is the content of a rank file. A null or empty text has no ids. ``pattern`` must match every character.
    """

    @F.arrow_udf("binary")
    def encoded(column: pa.Array) -> pa.Array:
        encoder = _encoder(ranks, pattern)
        out: list[bytes] = []
        for texts, _, _ in pieces(column):
            out += encoder.encode([x or "" for x in texts.to_pylist()])
        return pa.array(out, pa.binary())

    return encoded.asNondeterministic()(text)  # so that it runs once, however often its result is used


def decode_ids(ids: bytes, tokens: list[bytes]) -> bytes:
    """The bytes that ``ids`` stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def decode(ids: str | Column, ranks: bytes) -> Column:
    """The bytes that a column of ``ids`` stands for; null ids give none."""

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        tokens = tokens_by_rank(ranks)
        return pa.array((decode_ids(x.as_py() or b"", tokens) for x in column), pa.binary())

    return decoded.asNondeterministic()(ids)


def round_trip(text: str | Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """A struct of the ``ids`` of ``text`` and the bytes ``decoded`` from them.

    One Python process does both, where ``decode`` of ``encode`` would hold a second one beside it.
    """

    @F.arrow_udf("struct<ids: binary, decoded: binary>")
    def both(column: pa.Array) -> pa.Array:
        encoder = _encoder(ranks, pattern)
        ids: list[bytes] = []
        for texts, _, _ in pieces(column):
            ids += encoder.encode([x or "" for x in texts.to_pylist()])
        decoded = pa.array((decode_ids(x, encoder.tokens) for x in ids), pa.binary())
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], names=["ids", "decoded"])

    return both.asNondeterministic()(text)
