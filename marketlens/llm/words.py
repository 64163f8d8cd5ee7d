"""Words of whole text columns, found and hashed with numpy over Arrow buffers.

A column's texts lie behind one another in one byte buffer, so a few array operations
find and hash the words of many documents at once. All hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, so that memory doesn't
# depend on the batch; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def bytes_in(ranges: list[tuple[int, int]]) -> np.ndarray:
    """A table that is true for the byte values of the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Words between blanks: all bytes but space and \t \n \v \f \r.
NOT_BLANK = ~bytes_in([(0x20, 0x20), (0x09, 0x0D)])
# Runs of digits, ASCII letters and all characters beyond ASCII.
ALPHANUMERIC = bytes_in([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}


@lru_cache(maxsize=4)
def _powers_of(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _powers(base: int, size: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i below ``size``."""
    return _powers_of(base, 1 << max(20, (size - 1).bit_length()))[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each span: the difference of two prefix sums of a
    polynomial, shifted back to power 0."""
    size = len(values) + 1
    sums = np.zeros(size, np.uint64)
    np.cumsum(values * _powers(_BASE, size)[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), size)[starts])


@dataclass
class Words:
    """The words of a slice of texts.

    data: the bytes of all texts; offsets: text i is data[offsets[i]:offsets[i + 1]];
    starts, ends: each word's bytes; first: text i has words first[i] to first[i + 1].
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, fold_case: bool) -> np.ndarray:
        """A hash of each word; ``fold_case`` reads A-Z as a-z."""
        return self.span_hashes(self.starts, self.ends, fold_case)

    def span_hashes(self, starts, ends, fold_case: bool = False) -> np.ndarray:
        """A hash of each span of bytes."""
        return _span_hashes(_CODES[fold_case][self.data], starts, ends)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The word positions at which ``size`` words of one text begin, and the hash of
        each such window."""
        last = np.repeat(self.first[1:], self.counts) - size
        begin = np.flatnonzero(np.arange(len(hashes)) <= last)
        return begin, _span_hashes(hashes, begin, begin + size)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string column; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    """Find the maximal runs of word bytes; no word crosses from one text to the next."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, offsets, none, none, np.zeros(len(offsets), np.int64))
    inside = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    after[-1], after[:-1] = False, inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def slices(batch: pa.RecordBatch, column: str,
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece has about ``size`` bytes of text in ``column``."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False))
    begin = 0
    while begin < batch.num_rows:
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def per_text(counts_or_marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum an array over each text's stretch ``first[i]`` to ``first[i + 1]``."""
    sums = np.zeros(len(counts_or_marks) + 1, np.int64)
    np.cumsum(counts_or_marks, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the values that occur more than once, and of all their occurrences but
    the first."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, several = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    several[order[1:]] = same
    several[order[:-1]] |= same
    return several, again


def covered(begin: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Marks of the words inside any window of ``size`` words that starts at ``begin``."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + size, -1)
    return np.cumsum(change[:-1]) > 0
