"""Words, hashes and counts of whole Arrow columns of text, without a loop per word.

A word is a run of bytes other than space and the five ASCII controls from tab
to carriage return.  A batch of texts is cut into slices of about half a million
bytes, so working memory does not depend on the size of an Arrow batch; only a
single longer text makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
#: Documents in a slice, so that a document's number fits in the bits above a shingle's hash.
SLICE_DOCS = 1 << 12

_U = np.uint64
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=_U)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_powers = {_BASE: np.ones(1, _U), _INVERSE: np.ones(1, _U)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 20), base, _U)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """What ``hash_between`` needs of a sequence to hash any span of it."""
    sums = np.zeros(len(values) + 1, _U)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return sums


def hash_between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts] + (ends - starts).astype(_U))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span, equal for equal contents."""
    return hash_between(prefix_sums(values), starts, ends)


class Texts:
    """The texts of one slice: their bytes, where each begins, and where its words lie."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets, self.n = first, data, offsets, len(offsets) - 1
        inside = _IN_WORD[data]
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        full = offsets[:-1] < offsets[1:]
        before[offsets[:-1][full]] = False
        after[offsets[1:][full] - 1] = False
        self.inside = inside
        self.starts, self.ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        #: Of each text, the number of its first word; one more at the end.
        self.word_at = np.searchsorted(self.starts, offsets)
        self.n_words = np.diff(self.word_at)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A hash for each word; with ``fold_case``, A-Z count as a-z."""
        return span_hashes((_FOLDED if fold_case else _BYTES)[self.data], self.starts, self.ends)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of every line that has a word; lines end at line feeds."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.sort(np.concatenate([self.offsets[:-1][np.diff(self.offsets) > 0], breaks + 1]))
        ends = np.sort(np.concatenate([breaks, self.offsets[1:][np.diff(self.offsets) > 0]]))
        worded = np.searchsorted(self.starts, starts) < np.searchsorted(self.starts, ends)
        starts, ends = starts[worded], ends[worded]
        return np.searchsorted(self.offsets, starts, "right") - 1, span_hashes(_BYTES[self.data], starts, ends)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n), self.n_words)

    def total(self, marks: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        sums = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(marks, out=sums[1:])
        return np.diff(sums[self.offsets])


def keys_of(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One value for each text and hash, ordered by text."""
    return (owner.astype(_U) << _U(52)) | (hashes >> _U(12))


def windows(hashes: np.ndarray, word_at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that lies within one text."""
    at = np.arange(max(0, len(hashes) - size + 1))
    ends = np.repeat(word_at[1:], np.diff(word_at))
    at = at[at + size <= ends[: len(at)]]
    return at, span_hashes(hashes, at, at + size)


def slices(column: pa.Array) -> Iterator[Texts]:
    """Cut a column of text (null: empty) into slices for vectorised work."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
        to = min(max(to, at + 1), at + SLICE_DOCS, len(column))
        yield Texts(at, raw[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to
