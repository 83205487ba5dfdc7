"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

A word is a run of bytes other than ASCII white space (space, tab to carriage return), so bytes of
longer UTF-8 characters always belong to words. Hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18  # texts are worked on in groups of about this size, and hashed in blocks of it, to bound memory

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_EXACT[_SPACE] = 0
_FOLDED = _EXACT.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_STEP, CHUNK_BYTES), _powers(_INVERSE, CHUNK_BYTES)


@dataclass
class Texts:
    """Some neighbouring rows of a column: their bytes, and where each text starts and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words in order: start and end byte, hash; ``firsts[i]:firsts[i + 1]`` are those of text i."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Split a string column into groups of texts of about ``size`` bytes; nulls are empty. A long text is a group of its own."""
    column = (pc.fill_null(column, "") if column.null_count else column).cast(pa.large_string())
    _, offsets, data = column.buffers()
    n = len(column)
    bounds = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8) if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + size, side="right")) - 1)
        yield Texts(lo, data[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo])
        lo = hi


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash the bytes of each word, block by block; a word may lie in several blocks."""
    hashes = np.zeros(len(starts), np.uint64)
    for at in range(0, len(data), CHUNK_BYTES):
        lo, hi = np.searchsorted(ends, at, side="right"), np.searchsorted(starts, at + CHUNK_BYTES)
        if lo == hi:
            continue
        block = values[data[at:at + CHUNK_BYTES]]
        block *= _UP[:len(block)]
        begins = np.maximum(starts[lo:hi] - at, 0)
        sums = np.add.reduceat(block, begins) * _DOWN[begins]
        if starts[lo] < at:
            sums[:1] *= np.uint64(pow(int(_STEP), int(at - starts[lo]), 1 << 64))
        hashes[lo:hi] += sums
    return mix(hashes)


def split_words(texts: Texts, fold: bool = False, kinds: np.ndarray | None = None) -> Words:
    """Find and hash all words; with ``fold``, A-Z count as a-z.

    ``kinds`` gives each byte value a kind; words are also split where bytes of kinds 1 and 2 meet.
    """
    data, bounds = texts.data, texts.bounds
    inside = ~_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    if kinds is not None:
        own = kinds[data]
        cuts = np.flatnonzero((own[:-1] ^ own[1:]) == 3)
        begins[cuts + 1] = stops[cuts] = True
    filled = np.flatnonzero(np.diff(bounds))
    edges = bounds[filled]
    begins[edges] = inside[edges]
    edges = bounds[filled + 1] - 1
    stops[edges] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = _hash_words(data, starts, ends, _FOLDED if fold else _EXACT)
    return Words(starts, ends, hashes, np.searchsorted(starts, bounds))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words: the hashes by first word, and whether the run lies in one text."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    out = words.hashes[:n].copy()
    for i in range(1, size):
        out *= _STEP
        out += words.hashes[i:n + i]
    text = words.text
    return mix(out), text[:n] == text[size - 1:]


def shingle_sets(texts: Texts, size: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words in lower case.

    A text with fewer words has its whole sequence as one run; one without words has an empty set.
    """
    words = split_words(texts, fold=True)
    runs, _ = windows(words, size)
    for lo, hi in zip(words.firsts[:-1].tolist(), words.firsts[1:].tolist(), strict=True):
        if hi - lo >= size:
            found = np.sort(runs[lo:hi - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif hi > lo:
            whole = np.array([hi - lo], np.uint64)
            for at in range(lo, hi):
                whole = mix(whole * _STEP + words.hashes[at:at + 1])
            yield whole
        else:
            yield np.zeros(0, np.uint64)
