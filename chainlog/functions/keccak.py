"""Keccak-256 (the original padding used by Ethereum, not SHA3-256) over text columns.

Neither Spark nor the Python standard library ships this hash. Message ids are
Keccak-256 of short UTF-8 strings, so the permutation is written once over NumPy
``uint64`` lanes and applied to a whole Arrow batch at a time: each of the 24
rounds is a handful of vector operations across every row of the batch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

RATE_BYTES = 136  # 1088-bit rate of Keccak-256
_LANES = RATE_BYTES // 8


def _round_constants() -> list[int]:
    """The 24 iota constants, generated by the spec's degree-8 LFSR."""

    def rc(t: int) -> int:
        if t % 255 == 0:
            return 1
        r = 1
        for _ in range(t % 255):
            r <<= 1
            if r & 0x100:
                r ^= 0x171
        return r & 1

    out = []
    for ir in range(24):
        c = 0
        for j in range(7):
            if rc(j + 7 * ir):
                c |= 1 << ((1 << j) - 1)
        out.append(c)
    return out


def _rotation_offsets() -> dict[tuple[int, int], int]:
    """rho offsets: lane (x, y) is rotated by the triangular number of its step."""
    offsets = {(0, 0): 0}
    x, y = 1, 0
    for t in range(24):
        offsets[(x, y)] = ((t + 1) * (t + 2) // 2) % 64
        x, y = y, (2 * x + 3 * y) % 5
    return offsets


_RC = [np.uint64(c) for c in _round_constants()]
_ROT = _rotation_offsets()


def _rotl(a: np.ndarray, r: int) -> np.ndarray:
    if r == 0:
        return a
    return (a << np.uint64(r)) | (a >> np.uint64(64 - r))


def _permute(state: list[np.ndarray]) -> list[np.ndarray]:
    """Keccak-f[1600] on 25 lanes, each lane a vector over the batch."""
    a = state
    for rc in _RC:
        c = [a[x] ^ a[x + 5] ^ a[x + 10] ^ a[x + 15] ^ a[x + 20] for x in range(5)]
        d = [c[(x - 1) % 5] ^ _rotl(c[(x + 1) % 5], 1) for x in range(5)]
        a = [a[i] ^ d[i % 5] for i in range(25)]
        b = [None] * 25
        for x in range(5):
            for y in range(5):
                b[y + 5 * ((2 * x + 3 * y) % 5)] = _rotl(a[x + 5 * y], _ROT[(x, y)])
        a = [
            b[x + 5 * y] ^ (~b[(x + 1) % 5 + 5 * y] & b[(x + 2) % 5 + 5 * y])
            for y in range(5)
            for x in range(5)
        ]
        a = [a[i] for i in range(25)]
        a[0] = a[0] ^ rc
    return a


def _hash_same_length_blocks(messages: list[bytes], blocks: int, pad: int = 0x01) -> list[str]:
    n = len(messages)
    buf = np.zeros((n, blocks * RATE_BYTES), dtype=np.uint8)
    for i, m in enumerate(messages):
        buf[i, : len(m)] = np.frombuffer(m, dtype=np.uint8)
        buf[i, len(m)] ^= pad
    buf[:, -1] ^= 0x80
    words = buf.view("<u8").reshape(n, blocks * _LANES)
    state = [np.zeros(n, dtype=np.uint64) for _ in range(25)]
    for blk in range(blocks):
        for lane in range(_LANES):
            state[lane] = state[lane] ^ words[:, blk * _LANES + lane]
        state = _permute(state)
    digest = np.stack(state[:4], axis=1).astype("<u8").view(np.uint8).reshape(n, 32)
    return ["0x" + row.tobytes().hex() for row in digest]


def keccak256_hex(texts: list[str | None], pad: int = 0x01) -> list[str | None]:
    """'0x' + 64 hex digits of Keccak-256 of each text's UTF-8 bytes (None stays None).

    ``pad`` is the domain byte: 0x01 for Keccak-256; 0x06 gives SHA3-256, which
    lets the permutation be checked against ``hashlib``.
    """
    out: list[str | None] = [None] * len(texts)
    by_blocks: dict[int, list[int]] = {}
    encoded: list[bytes | None] = []
    for i, t in enumerate(texts):
        if t is None:
            encoded.append(None)
            continue
        b = t.encode("utf-8")
        encoded.append(b)
        by_blocks.setdefault(len(b) // RATE_BYTES + 1, []).append(i)
    with np.errstate(over="ignore"):
        for blocks, idx in by_blocks.items():
            hashed = _hash_same_length_blocks([encoded[i] for i in idx], blocks, pad)
            for i, h in zip(idx, hashed):
                out[i] = h
    return out


def keccak256_series(s: pd.Series) -> pd.Series:
    """Keccak-256 of each text of a pandas series (None stays None)."""
    values = [None if (v is None or (isinstance(v, float) and np.isnan(v))) else v for v in s]
    return pd.Series(keccak256_hex(values), index=s.index, dtype=object)
