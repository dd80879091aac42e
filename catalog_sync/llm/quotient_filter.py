"""Exact counters for phrases of word ids, kept as counting quotient filters.

A phrase is packed into a number of fixed width and permuted, so that its bits
look random but can be turned back.  The first bits (the quotient) aren't
stored: they follow from the place in the filter, two bits an entry.  The other
bits (the remainder) are stored in full, so no two phrases share a counter.
Entries are in order, which lets filters be merged and split by quotient.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from catalog_sync.llm.words import mixed


class Entries(NamedTuple):
    """Permuted phrases in order, each once, and how often each occurs."""

    high: np.ndarray
    low: np.ndarray
    counts: np.ndarray


class Packed(NamedTuple):
    """A filter as bytes; ``places``, ``rests`` and ``counts`` hold quotients, remainders and counters."""

    size: int
    places: bytes
    rests: bytes
    counts: bytes


def _bytes_of(values: np.ndarray, width: int) -> bytes:
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _values_of(data: bytes, width: int, size: int) -> np.ndarray:
    out = np.zeros((size, 8), dtype=np.uint8)
    out[:, :width] = np.frombuffer(data, dtype=np.uint8).reshape(size, width)
    return out.view("<u8").ravel().astype(np.uint64)


class PhraseLayout(NamedTuple):
    """How phrases of up to ``words`` (four at most) ids of ``id_bits`` (32 at most) bits are packed.

    The first half of the ids makes the ``high`` number, the others the ``low``
    one; id 0 fills shorter phrases.
    """

    id_bits: int
    words: int

    @property
    def high_bits(self) -> int:
        return self.id_bits * ((self.words + 1) // 2)

    @property
    def low_bits(self) -> int:
        return self.id_bits * (self.words // 2)

    def _turned(self, high: np.ndarray, low: np.ndarray, turns: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
        """Each turn changes one half by a hash of the other, so the same turns in reverse undo it."""
        for turn in turns:
            if turn % 2:
                low = low ^ (mixed(high + np.uint64(turn)) & np.uint64((1 << self.low_bits) - 1))
            else:
                high = high ^ (mixed(low + np.uint64(turn + 1)) & np.uint64((1 << self.high_bits) - 1))
        return high, low

    def counted(self, ids: np.ndarray, size: int) -> Entries:
        """Count all runs of ``size`` ids in a sequence; a run with a 0 in it is no phrase."""
        n = max(0, len(ids) - size + 1)
        columns = [ids[i : i + n].astype(np.uint64) for i in range(size)]
        real = np.logical_and.reduce([c > 0 for c in columns])
        columns = [c[real] for c in columns] + [np.zeros(1, np.uint64)] * (self.words - size)
        halves = []
        for part in (columns[: (self.words + 1) // 2], columns[(self.words + 1) // 2 :]):
            half = np.zeros(int(real.sum()), dtype=np.uint64)
            for column in part:
                half = half << np.uint64(self.id_bits) | column
            halves.append(half)
        return self._summed(*self._turned(*halves, (0, 1, 2, 3)), np.ones(len(halves[0]), dtype=np.uint64))

    def phrases(self, entries: Entries) -> np.ndarray:
        """The ids of each entry, a row of ``words`` each."""
        high, low = self._turned(entries.high, entries.low, (3, 2, 1, 0))
        out, mask = np.zeros((len(high), self.words), dtype=np.uint64), np.uint64((1 << self.id_bits) - 1)
        first = (self.words + 1) // 2
        for i in range(self.words):
            half, behind = (high, first - 1 - i) if i < first else (low, self.words - 1 - i)
            out[:, i] = half >> np.uint64(self.id_bits * behind) & mask
        return out

    def _summed(self, high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> Entries:
        if self.high_bits + self.low_bits <= 64:
            order = np.argsort(high << np.uint64(self.low_bits) | low)
        else:
            order = np.lexsort((low, high))
        high, low, counts = high[order], low[order], counts[order]
        new = np.ones(len(high), dtype=bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        at = np.flatnonzero(new)
        return Entries(high[at], low[at], np.add.reduceat(counts, at) if len(at) else counts)

    def merged(self, parts: Iterable[Entries]) -> Entries:
        """One filter's entries from those of several (one at least)."""
        return self._summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))

    def _rest_bits(self, size: int, known: int) -> int:
        """High bits that are stored: not the ``known`` ones, nor about one bit for each doubling of the size."""
        return max(0, self.high_bits - known - max(0, size.bit_length() - 1))

    def packed(self, entries: Entries, known: int) -> Packed:
        """As bytes; all entries have the same first ``known`` bits, which aren't stored."""
        size = len(entries.high)
        inner = entries.high & np.uint64((1 << (self.high_bits - known)) - 1)
        rest = self._rest_bits(size, known)
        bits = np.zeros(size + (1 << (self.high_bits - known - rest)), dtype=bool)
        bits[(inner >> np.uint64(rest)).astype(np.int64) + np.arange(size)] = True
        rests = _bytes_of(inner & np.uint64((1 << rest) - 1), -(-rest // 8)) + _bytes_of(entries.low, -(-self.low_bits // 8))
        large = entries.counts[entries.counts >= 255].astype("<u8")
        counts = np.minimum(entries.counts, 255).astype(np.uint8).tobytes() + large.tobytes()
        return Packed(size, np.packbits(bits).tobytes(), rests, counts)

    def unpacked(self, packed: Packed, first: int, known: int) -> Entries:
        """The entries of a packed filter whose first ``known`` bits are ``first``."""
        size, rest = packed.size, self._rest_bits(packed.size, known)
        quotients = np.flatnonzero(np.unpackbits(np.frombuffer(packed.places, dtype=np.uint8))) - np.arange(size)
        cut = size * -(-rest // 8)
        high = quotients.astype(np.uint64) << np.uint64(rest) | _values_of(packed.rests[:cut], -(-rest // 8), size)
        if known:
            high |= np.uint64(first << (self.high_bits - known))
        low = _values_of(packed.rests[cut:], -(-self.low_bits // 8), size)
        counts = np.frombuffer(packed.counts[:size], dtype=np.uint8).astype(np.uint64)
        counts[counts == 255] = np.frombuffer(packed.counts[size:], dtype="<u8")
        return Entries(high, low, counts)

    def split(self, entries: Entries, known: int) -> Iterator[tuple[int, Packed]]:
        """A packed filter for each value of the first ``known`` bits that occurs."""
        first = (entries.high >> np.uint64(self.high_bits - known)).astype(np.int64) if known else np.zeros(len(entries.high), np.int64)
        cuts = np.flatnonzero(np.diff(first, prepend=-1, append=-1)) if len(first) else []
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield int(first[start]), self.packed(Entries(*(x[start:end] for x in entries)), known)
