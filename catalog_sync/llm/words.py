"""Words of whole texts as 64-bit hashes, for a column of texts at a time.

A word is a run of characters other than blank and the five ASCII controls
from tab to carriage return; A-Z count as a-z.  Texts are hashed in blocks of a
few megabytes that end at a word's end, so a very long text needs no more room
than its own words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

#: A random number per byte value; A-Z share those of a-z.
_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUE[ord("A") : ord("Z") + 1] = _VALUE[ord("a") : ord("z") + 1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > BLOCK_BYTES:
        return powers(_BASE, n), powers(_INVERSE, n)
    if 0 not in _POWERS:
        _POWERS[0] = powers(_BASE, BLOCK_BYTES), powers(_INVERSE, BLOCK_BYTES)
    return _POWERS[0][0][:n], _POWERS[0][1][:n]


class Words(NamedTuple):
    """Words of consecutive texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray  #: of each word, in bytes from its text's start
    ends: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i] : self.first[i + 1]]


def _block(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words in ``data``; ``cuts``: where texts start."""
    filled = ~_SPACE[data]
    begins = filled.copy()
    begins[1:] &= ~filled[:-1]
    cuts = cuts[cuts < len(data)]
    begins[cuts] = filled[cuts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    stops = ~filled
    stops[cuts] = True
    stops = np.append(np.flatnonzero(stops), len(data))
    ends = stops[np.searchsorted(stops, starts, side="right")]
    up, down = _powers_for(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[data] * up, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts]), starts, ends


def hashed_words(texts: pa.Array) -> Words:
    """The words of every text of a string column; a null text has none."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(texts) or offsets[0] == offsets[-1]:
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(len(texts) + 1, dtype=np.int64), none.astype(np.uint64), none, none)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    parts, at = [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data):  # back to the last blank or text start, else on to the next
            inside = offsets[(offsets > at) & (offsets <= end)]
            blanks = np.flatnonzero(_SPACE[data[at:end]])
            stop = max(inside[-1] if len(inside) else 0, at + blanks[-1] + 1 if len(blanks) else 0)
            if stop > at:
                end = stop
                break
            end = min(end + BLOCK_BYTES, len(data))
        cuts = offsets[(offsets >= at) & (offsets < end)] - at
        hashes, starts, ends = _block(data[at:end], cuts)
        parts.append((hashes, starts + at, ends + at))
        at = end
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts, strict=True))
    first = np.searchsorted(starts, offsets)
    shift = np.repeat(offsets[:-1], np.diff(first))
    return Words(first, hashes, starts - shift, ends - shift)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, in order; fewer words give one hash of them all."""
    if not len(words):
        return words
    size = min(size, len(words))
    up = powers(0xD6E8FEB86659FD93, size)
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        out += words[i : len(words) - size + 1 + i] * up[i]
    return mixed(out)


def text_blocks(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that work on one batch stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
