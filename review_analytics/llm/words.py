"""Words of whole texts, found and hashed for many texts at once with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.  All six are single bytes in UTF-8, so the work is done on the bytes of an Arrow
string column and no string object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer text is handled alone.
SLICE_BYTES = 1_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Any odd multiplier has an inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64; at least n of them."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return known


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def rolling_hashes(hashes: np.ndarray, free: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``n`` words in a row that are all free, and where each begins."""
    if n > len(hashes):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    used = np.concatenate([[0], np.cumsum(~free)])
    at = np.flatnonzero(used[n:] == used[:-n])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(_BASE, len(hashes))[: len(hashes)], dtype=np.uint64)])
    return mix((sums[at + n] - sums[at]) * powers(_INVERSE, len(hashes) + 1)[at]), at


@dataclass
class Words:
    """The words of some texts: text i has words first[i] to first[i + 1]."""

    data: np.ndarray  # the texts' bytes, one text after the other
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        terms = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(self.data))[: len(self.data)],
                  out=terms[1:])
        return mix((terms[self.end] - terms[self.start]) * powers(_INVERSE, len(self.data) + 1)[self.start])

    @cached_property
    def text_index(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def strings(self, which: np.ndarray) -> list[str]:
        raw = self.data.tobytes()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(self.start[which], self.end[which])]

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the k words from each word on, and whether they all lie in that word's text."""
        n = len(self.start)
        if n == 0:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        padded = np.concatenate([self.hashes, np.zeros(k, np.uint64)])
        run = padded[:n].copy()
        for j in range(1, k):
            run = run * np.uint64(_BASE) + padded[j : n + j]
        return mix(run), np.arange(n) + k <= self.first[1:][self.text_index]


def find_words(texts: pa.Array, lower: bool = True) -> Words:
    """Words of a string column without nulls; ``lower`` makes the letters A-Z lower case first."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    bounds = bounds[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # a text that follows another without white space between them still begins a word
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins[cuts] = True
    ends[cuts] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(data, start, end, np.searchsorted(start, bounds))


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Consecutive rows whose texts have about SLICE_BYTES bytes in all, with the texts; null becomes empty."""
    texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
        yield batch.slice(at, to - at), texts.slice(at, to - at)
        at = to
