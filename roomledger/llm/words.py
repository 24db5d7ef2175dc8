"""Vectorised words, lines and n-grams over Arrow text columns.

A word is a maximal run of characters other than the space and the ASCII
controls 9 to 13.  Everything works on the UTF-8 bytes of many texts at once,
so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    h = values.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(32)
    h *= _STEP
    h ^= h >> np.uint64(32)
    h *= _STEP
    h ^= h >> np.uint64(32)
    return h


def slices(table: pa.RecordBatch | pa.Table, column: str = "text", limit: int = SLICE_BYTES) -> Iterator:
    """Split a batch into row ranges of about ``limit`` bytes of text, one row at least."""
    if isinstance(table, pa.Table):
        for batch in table.combine_chunks().to_batches():
            yield from slices(batch, column, limit)
        return
    _, ends = text_buffer(table.column(column))
    first = 0
    while first < table.num_rows:
        last = int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), table.num_rows)
        yield table.slice(first, last - first)
        first = last


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text in them; a null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, dtype=wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


@dataclass
class Words:
    """Words of many texts: byte ranges, and ``bounds[i]:bounds[i + 1]`` for those of text ``i``."""

    raw: np.ndarray
    texts: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        size = self.end - self.start
        longest = int(size.max()) if len(size) else 0
        order = np.argsort(-size.astype(np.int16) if longest < 1 << 15 else -size, kind="stable")  # small numbers sort faster
        start = self.start[order]
        # so many words are longer than each number of bytes
        alive = len(size) - np.cumsum(np.bincount(size, minlength=longest + 1))
        h = np.full(len(size), _MIX, dtype=np.uint64)
        for i in range(longest):
            n = alive[i]
            part = h[:n]
            part ^= self.raw[start[:n] + i]
            part *= _STEP
            part ^= part >> np.uint64(29)
        out = np.empty_like(h)
        out[order] = h
        return out

    def text(self, i: int) -> str:
        return self.raw[self.start[i] : self.end[i]].tobytes().decode()


def split_words(texts: pa.Array, lower: bool = False, alphanumeric: bool = False, letters: bool = False) -> Words:
    """Find the words of each text.

    ``lower`` folds A-Z first; ``alphanumeric`` splits at all other ASCII
    characters too, so punctuation makes no difference; ``letters`` splits at
    digits as well.
    """
    raw, ends = text_buffer(texts)
    if lower:
        raw = np.where((raw >= 65) & (raw <= 90), raw | 32, raw)
    within = np.zeros(len(raw) + 1, dtype=bool)
    within[:-1] = ~(_NOT_LETTER if letters else _NOT_ALPHANUMERIC if alphanumeric else _SPACE)[raw]
    before = np.zeros(len(raw) + 1, dtype=bool)
    before[1:] = within[:-1]
    before[ends] = False  # a word never runs on into the next text
    start = np.flatnonzero(within & ~before)
    after = within.copy()
    after[ends] = False
    end = np.flatnonzero(within[:-1] & ~after[1:]) + 1
    return Words(raw, ends, start, end, np.searchsorted(start, ends))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive items, whichever texts they belong to."""
    h = np.zeros(max(len(hashes) - size + 1, 0), dtype=np.uint64)
    for i in range(size if len(h) else 0):
        h *= _MIX
        h += hashes[i : i + len(h)]
    return mix(h)


def inside(bounds: np.ndarray, size: int) -> np.ndarray:
    """The first word of every window of ``size`` words that lies inside one text."""
    first = np.arange(max(int(bounds[-1]) - size + 1, 0))
    return first[first + size <= np.repeat(bounds[1:], np.diff(bounds))[: len(first)]]


def ngrams(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every window of ``size`` words inside one text, and the first word of each."""
    at = inside(bounds, size)
    return windows(hashes, size)[at], at


def covered(at: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a window of ``size`` words that starts at one of ``at``."""
    steps = np.bincount(at, minlength=total + 1) - np.bincount(np.minimum(at + size, total), minlength=total + 1)
    return np.cumsum(steps[:-1]) > 0


def per_text(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many flagged items each range ``ends[i]:ends[i + 1]`` holds."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[ends[1:]] - total[ends[:-1]]
