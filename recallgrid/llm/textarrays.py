"""Whole texts as flat numpy arrays.

A slice of an Arrow string column is one buffer of UTF-8 bytes with offsets.
Words, lines and word windows of all its texts are found and hashed with array
operations, without a Python loop over texts or words.  Words are maximal runs
of characters other than space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 11
HASH_BITS = 51  # of a shingle; the other bits hold a text's place in its slice

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """base**0 .. base**(length - 1) modulo 2**64, kept for the next slice."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if length <= SLICE_BYTES + 1:
            _powers[base] = table
    return table[:length]


def counts_within(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each range offsets[i]..offsets[i + 1]."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds at most max_rows texts and about
    max_bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            stop = min(stop, start + max_rows)
            yield batch.slice(start, stop - start)
            start = stop


class Texts:
    """The texts of one slice; a null text counts as empty."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, ends, data = column.buffers()
        offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
        first, last = (int(offsets[0]), int(offsets[-1])) if len(offsets) else (0, 0)
        raw = np.frombuffer(data, np.uint8)[first:last] if data is not None else np.zeros(0, np.uint8)
        self.raw = LOWER[raw] if lower else raw
        self.offsets = offsets - first if len(offsets) else np.zeros(1, np.int64)
        self.in_word = ~SPACE[self.raw]
        self._prefix: np.ndarray | None = None
        self.word_starts, self.word_ends = self._runs()
        #: Words of text i are word_offsets[i]..word_offsets[i + 1].
        self.word_offsets = np.searchsorted(self.word_starts, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def _runs(self) -> tuple[np.ndarray, np.ndarray]:
        n = len(self.raw)
        cut = np.zeros(n + 1, bool)  # a text begins here, so a word ends before
        cut[self.offsets] = True
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = self.in_word
        starts = inside[1:-1] & (~inside[:-2] | cut[:-1])
        ends = inside[1:-1] & (~inside[2:] | cut[1:])
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal bytes give equal hashes in every slice."""
        if self._prefix is None:
            n = len(self.raw)
            self._prefix = np.zeros(n + 1, np.uint64)
            np.cumsum(_BYTE_CODES[self.raw] * _power_table(_MULTIPLIER, n), out=self._prefix[1:])
        inverse = _power_table(_INVERSE, len(self.raw) + 1)
        return mix((self._prefix[ends] - self._prefix[starts]) * inverse[starts])

    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.word_starts, self.word_ends)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the lines between newlines, and the text each is in."""
        newlines = np.flatnonzero(self.raw == 10)
        starts = np.concatenate([self.offsets[:-1], newlines + 1])
        ends = np.concatenate([newlines, self.offsets[1:]])
        owner_s = np.concatenate([np.arange(len(self)),
                                  np.searchsorted(self.offsets, newlines, "right") - 1])
        owner_e = np.concatenate([owner_s[len(self):], np.arange(len(self))])
        by_start, by_end = np.lexsort((starts, owner_s)), np.lexsort((ends, owner_e))
        return starts[by_start], ends[by_end], owner_s[by_start]

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every window of ``size`` words: first word, hash, and the text it is in."""
        per_text = np.maximum(np.diff(self.word_offsets) - size + 1, 0)
        owner = np.repeat(np.arange(len(self)), per_text)
        first = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        first = first + self.word_offsets[owner]
        value = np.zeros(len(first), np.uint64)
        for k in range(size):
            value = value * np.uint64(_MULTIPLIER) + hashes[first + k]
        return first, mix(value), owner

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingles of every text, as sorted hashes with offsets.

        A text of fewer than ``size`` words has one shingle, all its words; a
        text without words has none.
        """
        words = self.word_hashes()
        _, value, owner = self.windows(words, size)
        n_words = np.diff(self.word_offsets)
        short = np.flatnonzero((n_words > 0) & (n_words < size))
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            there = n_words[short] > k
            whole[there] = (whole[there] * np.uint64(_MULTIPLIER)
                            + words[self.word_offsets[short[there]] + k])
        value = np.concatenate([value, mix(whole + n_words[short].astype(np.uint64))])
        owner = np.concatenate([owner, short])
        # One sort by text and hash together is much faster than a sort by two keys.
        both = np.sort((owner.astype(np.uint64) << np.uint64(HASH_BITS)) | (value >> np.uint64(64 - HASH_BITS)))
        both = both[np.diff(both, prepend=both[:1] + np.uint64(1)) != 0]
        value, owner = both & np.uint64((1 << HASH_BITS) - 1), (both >> np.uint64(HASH_BITS)).astype(np.int64)
        return value, np.searchsorted(owner, np.arange(len(self) + 1))


def repeated(owner: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Which (owner, value) pairs occur more than once."""
    keys = mix(value + owner.astype(np.uint64) * np.uint64(_MULTIPLIER))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys
