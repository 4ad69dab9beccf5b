"""Vectorised words, lines and their 64-bit hashes over Arrow text columns.

A column of texts is one UTF-8 buffer with offsets, so words can be found and
hashed with a few numpy passes over its bytes, with no Python object per word.
A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``; cutting
UTF-8 at these ASCII bytes never splits a character.  Hashes are the same in
every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; one longer text is still handled whole.
PIECE_BYTES = 1 << 18

_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER)) | np.uint64(1)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below ``n``."""
    out = np.full(n, base & _MASK, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Powers:
    """Powers of the hash multiplier and of its inverse, grown to the longest text met."""

    def __init__(self):
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, PIECE_BYTES * 2)
            self.up, self.down = powers(_MULTIPLIER, n), powers(pow(_MULTIPLIER, -1, 1 << 64), n)
        return self.up, self.down


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, offsets)`` of a string column as UTF-8 bytes; null texts are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offs = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offs


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole texts of about ``limit`` bytes: ``(first, end, data, offsets)``."""
    data, offs = text_buffers(texts)
    lo, n = 0, len(offs) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offs, offs[lo] + limit, "right")) - 1)
        hi = min(hi, n)
        yield lo, hi, data[offs[lo]:offs[hi]], offs[lo:hi + 1] - offs[lo]
        lo = hi


def runs(inside: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true bytes, never across two texts: ``(starts, ends, text index)``."""
    n = len(inside)
    if n == 0:
        none = np.zeros(0, np.int64)
        return none, none, none
    first = np.ones(n, bool)
    first[1:] = ~inside[:-1]
    first[offs[:-1][offs[:-1] < n]] = True
    last = np.ones(n, bool)
    last[:-1] = ~inside[1:]
    last[offs[1:][offs[1:] > 0] - 1] = True
    starts, ends = np.flatnonzero(inside & first), np.flatnonzero(inside & last) + 1
    return starts, ends, np.searchsorted(offs, starts, "right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: Powers) -> np.ndarray:
    """A 64-bit hash of each byte span, from one running sum over the buffer."""
    up, down = table.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, doc: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of one text, with the index of each first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(doc[:n] == doc[size - 1:])
    h = np.zeros(len(at), np.uint64)
    for i in range(size):
        h = mix(h * np.uint64(31) + words[at + i] + np.uint64(i + 1))
    return h, at


def per_text(values: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Sum ``values`` by text index, as 64-bit integers."""
    return np.bincount(doc, weights=values, minlength=n).astype(np.int64)
