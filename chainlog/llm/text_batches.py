"""Arrow text columns as NumPy byte arrays, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20

WHITE_SPACE = " \t\n\x0b\x0c\r"


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets): text i is ``bytes[offsets[i]:offsets[i + 1]]``; a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(texts: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Runs of whole texts of at most ``max_bytes`` together (a longer text comes alone): (texts, bytes, offsets)."""
    data, offsets = utf8(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1)
        yield (
            texts.slice(start, stop - start),
            data[offsets[start] : offsets[stop]],
            offsets[start : stop + 1] - offsets[start],
        )
        start = stop


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values[offsets[i]:offsets[i + 1]]`` for each i; an empty segment gives 0."""
    sums = np.zeros(len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64)
    full = offsets[1:] > offsets[:-1]
    if full.any():
        sums[full] = np.add.reduceat(values, offsets[:-1][full], dtype=sums.dtype)
    return sums
