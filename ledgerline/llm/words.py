"""Words and word shingles of whole Arrow text columns as numpy arrays.

Texts stay in their Arrow buffer: no Python string is made per word. A word is a run of
bytes outside space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000  # texts worked on at once; a longer text is a slice of its own
SHINGLE_WORDS = 5

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20240611)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256).astype(np.uint64)
_FACTORS = _RANDOM.integers(1, 2**63, SHINGLE_WORDS).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept between calls."""
    if base not in _powers or len(_powers[base]) < n:
        factors = np.full(max(n, SLICE_BYTES), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """The words of a slice of texts.

    ``data`` holds the texts' UTF-8 bytes; text i lies at ``bounds[i]:bounds[i + 1]`` and
    has the words ``first[i]:first[i + 1]``. Word j lies at ``start[j]:end[j]`` of ``data``.
    """

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` ignores the case of A to Z."""
        if not len(self.start):
            return np.empty(0, np.uint64)
        codes = (_BYTE_CODES[_LOWER] if lower else _BYTE_CODES).copy()
        codes[_BLANK] = 0
        values = codes[self.data] * _powers_of(_BASE, len(self.data))
        return mix(np.add.reduceat(values, self.start) * _powers_of(_BASE_INVERSE, len(self.data))[self.start])

    def spans(self) -> np.ndarray:
        """A 64-bit hash of each span from ``start`` to ``end``, blanks inside it included."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * _powers_of(_BASE, len(self.data)), out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * _powers_of(_BASE_INVERSE, len(self.data) + 1)[self.start])


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``limit`` bytes: first row, end row, their bytes, their bounds.

    A null text counts as an empty one. No text is ever cut.
    """
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + limit, "right")) - 1)
        yield low, high, data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low]
        low = high


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """The words of texts that lie one after another in ``data``."""
    filled = ~_BLANK[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = filled[:-1], filled[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    before[edges], after[edges - 1] = False, False
    start, end = np.flatnonzero(filled & ~before), np.flatnonzero(filled & ~after) + 1
    return Words(data, bounds, start, end, np.searchsorted(start, bounds))


def shingles(words: Words, hashes: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words (at most five) of each text, repeats included, and their bounds per text.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts = words.counts
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(words.first[:-1] - bounds[:-1], sizes) + np.arange(bounds[-1])
    room = np.repeat(np.minimum(counts, size), sizes)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = room.astype(np.uint64)
    for k in range(size):
        total += np.where(k < room, padded[at + k], np.uint64(0)) * _FACTORS[k]
    return mix(total), bounds


def char_grams(data: np.ndarray, bounds: np.ndarray, sizes: tuple[int, ...], lower: bool = False) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the runs of characters of texts that lie one after another in ``data``.

    For each size, one hash per character, of the run that starts there; runs that would leave their
    text are 0. Also the bounds of each text's characters.
    """
    starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    chars = np.searchsorted(starts, bounds)
    codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    sums, back = sums[starts], _powers_of(_BASE_INVERSE, len(data))[starts[:-1]]
    found = []
    for size in sizes:
        runs = np.zeros(len(back), np.uint64)
        if len(back) >= size:
            runs[: len(back) - size + 1] = mix((sums[size:] - sums[:-size]) * back[: len(back) - size + 1] + np.uint64(size)) | np.uint64(1)
        for k in range(1, size):  # the last runs of a text would reach into the next one
            last = chars[1:] - k
            runs[last[last >= chars[:-1]]] = 0
        found.append(runs)
    return found, chars


def sums_per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each text's values; 0 for a text without any."""
    sums = np.zeros(len(bounds) - 1)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=np.float64)
    return sums
