"""Hashing every word of a column of texts at once.

Used inside Spark tasks, on Arrow batches.  A word is a run of bytes other
than space, tab and line breaks.  Its hash is a polynomial in its bytes modulo
2**64, so one pass over the bytes of a batch yields all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
SLICE = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_EXACT = np.where(_BLANK, 0, np.arange(256) + 1).astype(np.uint64)
_LOWER = _EXACT.copy()
_LOWER[65:91] = _EXACT[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, extended when a longer block comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK + 1)
            self.up, self.down = (
                np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)], dtype=np.uint64)
                for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins (n + 1 numbers)."""
    if pa.types.is_dictionary(texts.type):
        texts = texts.dictionary_decode()
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    body = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return body, at - at[0]


def slices(texts: pa.Array, size: int = SLICE) -> Iterator[pa.Array]:
    """Runs of rows with about ``size`` bytes, so that temporary arrays stay small."""
    _, starts = text_bytes(texts)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(starts, starts[begin] + size, "right")) - 1)
        yield texts.slice(begin, end - begin)
        begin = end


def hash_runs(body: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Hashes of the runs of bytes that begin at ``begins`` and end where the next begins."""
    hashes, first = [np.zeros(0, np.uint64)], 0
    while first < len(begins):
        last = max(first + 1, int(np.searchsorted(begins, begins[first] + BLOCK, "right")) - 1)
        lo, hi = begins[first], begins[last] if last < len(begins) else len(body)
        up, down = _POWERS.upto(hi - lo)
        at = begins[first:last] - lo
        hashes.append(mix(np.add.reduceat((body[lo:hi] + np.uint64(1)) * up, at) * down[at]))
        first = last
    return np.concatenate(hashes)


def _blocks(body: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts the bytes into blocks that end where no word continues."""
    begin = 0
    while begin < len(body):
        end, step = min(begin + BLOCK, len(body)), BLOCK
        while end < len(body):
            row = starts[np.searchsorted(starts, end, "right") - 1]
            blanks = np.flatnonzero(_BLANK[body[max(begin, end - 4096, row):end]])
            if len(blanks):
                end = max(begin, end - 4096, row) + int(blanks[-1]) + 1
                break
            if row > begin:
                end = int(row)
                break
            step *= 2  # one very long word
            end = min(begin + step, len(body))
        yield begin, end
        begin = end


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the number of words before each text (n + 1 numbers).

    ``lower`` treats A-Z as a-z.  Null and empty texts have no words.
    """
    body, starts = text_bytes(texts)
    values = _LOWER if lower else _EXACT
    hashes, begins = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for lo, hi in _blocks(body, starts):
        part = body[lo:hi]
        up, down = _POWERS.upto(len(part))
        inside = ~_BLANK[part]
        fresh = inside.copy()
        fresh[1:] &= ~inside[:-1]
        rows = starts[np.searchsorted(starts, lo):np.searchsorted(starts, hi)] - lo
        fresh[rows] = inside[rows]
        at = np.flatnonzero(fresh)
        if len(at):
            hashes.append(mix(np.add.reduceat(values[part] * up, at) * down[at]))
            begins.append(at + lo)
    begin = np.concatenate(begins)
    return np.concatenate(hashes), np.searchsorted(begin, starts)


def windows(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and their offsets by text.

    A text with fewer words, but at least one, has one run: all of its words.
    """
    n = np.diff(counts)
    per_text = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    offsets = np.r_[0, np.cumsum(per_text)]
    first = np.repeat(counts[:-1] - offsets[:-1], per_text) + np.arange(offsets[-1])
    left = np.repeat(n, per_text)
    padded = np.r_[hashes, np.zeros(size, np.uint64)]
    out = np.zeros(len(first), np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + np.where(k < left, padded[first + k], np.uint64(0))
    return mix(out), offsets
