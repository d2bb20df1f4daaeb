"""Word and shingle hashes of many texts at once, on the raw UTF-8 bytes.

A word's hash is a polynomial in a fixed odd base over random 64-bit byte
codes, taken from running sums, so no string object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

BLOCK_BYTES = 1 << 20
SPACES = (9, 10, 11, 12, 13, 32)


def byte_codes(separators) -> np.ndarray:
    """Random code per byte, A-Z as a-z; separators have code 0."""
    codes = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


SPACE_CODES = byte_codes(SPACES)
_ALL_BYTES = np.random.default_rng(20240102).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _table(name: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        factors = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        factors[0] = 1
        _powers[name] = np.cumprod(factors)
    return _powers[name][:n]


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``BLOCK_BYTES``.

    Yields (first row, bytes, row offsets into the bytes).  Nulls are empty.
    """
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        yield at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                codes: np.ndarray = SPACE_CODES) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each row's first word (one more at the end)."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    coded = codes[data]
    inside = coded != 0
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:n]
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(coded * _table("up", _BASE, n), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _table("down", _INVERSE, n)[starts])
    return hashes, np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``size`` consecutive words from each position that has them."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k:k + n]
    return mixed(total)


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each place that has them, case kept."""
    n = len(data)
    if n < size:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_ALL_BYTES[data] * _table("up", _BASE, n), out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * _table("down", _INVERSE, n - size + 1))
