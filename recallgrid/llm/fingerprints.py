"""Document fingerprints from prefix polynomial hashes.

The polynomial hash of a text is the sum of its characters' code points times rising
powers of a base, modulo the prime 2**61 - 1.  An array of the hashes of all prefixes gives
the hash of any span by one subtraction and one multiplication, so two spans anywhere can be
compared without reading them, and the longest common extension of two positions is found
by binary search over its length.

A fingerprint is a sample of a text's prefix array, at places that its content chooses: a
place is kept if the hash of the few characters before it is small enough.  Texts that
share a passage keep the same places in it, and as the sample holds prefixes, the spans
between any two of them can still be compared, also with a sparser sample.  A few prefixes
at even distances show how far two texts agree from their start, for texts too short or too
monotonous to keep places of their own.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from recallgrid.llm.textarrays import mix, text_slices

PRIME = (1 << 61) - 1
BASE = 0x0F8D_2A6B_3C91_E547
INVERSE = pow(BASE, -1, PRIME)
#: Prefixes are summed in blocks short enough for 64 bits: 21 bits of a code point, 31 of a power.
BLOCK = 1 << 10
#: Characters before a place that decide whether it is kept.
WINDOW = 8
#: Places that a fingerprint keeps at most.
MOST_PLACES = 40
#: Bytes of text that are hashed at a time; their arrays take some sixty times as much.
SLICE = 1 << 18

PLACE = np.dtype([("at", "<u4"), ("value", "<u8")])
_LOW, _LEVEL_BITS = np.uint64(PRIME), np.uint64(61)


def _reduce(x: np.ndarray) -> np.ndarray:
    x = (x & _LOW) + (x >> np.uint64(61))
    return np.where(x >= _LOW, x - _LOW, x)


def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a * b modulo the prime, in 64-bit steps."""
    half = np.uint64((1 << 31) - 1)
    a_high, a_low, b_high, b_low = a >> np.uint64(31), a & half, b >> np.uint64(31), b & half
    middle = a_low * b_high + a_high * b_low
    low = np.uint64((1 << 30) - 1)
    return _reduce(a_high * b_high * np.uint64(2) + (middle >> np.uint64(30)) + ((middle & low) << np.uint64(31))
                   + a_low * b_low)


def _running_sums(values: np.ndarray) -> np.ndarray:
    """Sums of all values before each, modulo the prime; one more than there are values."""
    high = np.concatenate([[0], np.cumsum(values >> np.uint64(31))]).astype(np.uint64)
    low = np.concatenate([[0], np.cumsum(values & np.uint64((1 << 31) - 1))]).astype(np.uint64)
    return _reduce(times(_reduce(high), np.uint64(1 << 31)) + _reduce(low))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, times(out, np.uint64(pow(base, len(out), PRIME)))])
    return out[:count]


_POWERS, _INVERSES = _powers(BASE, BLOCK), _powers(INVERSE, BLOCK)


def inverse_power(exponents: np.ndarray) -> np.ndarray:
    """BASE ** -exponent, for exponents below 2**40."""
    exponents = exponents.astype(np.int64)
    out = _INVERSES[exponents % BLOCK]
    for k in range(1, 4):
        part = exponents // BLOCK ** k % BLOCK
        if part.any():
            out = times(out, _powers(pow(INVERSE, BLOCK ** k, PRIME), int(part.max()) + 1)[part])
    return out


class PrefixHashes:
    """Prefix hashes of one array of code points; positions count characters."""

    def __init__(self, codes: np.ndarray):
        blocks = len(codes) // BLOCK + 1
        padded = np.zeros(blocks * BLOCK, np.uint64)
        padded[:len(codes)] = codes
        padded = padded.reshape(blocks, BLOCK)
        high = np.cumsum(padded * (_POWERS >> np.uint64(31)), axis=1)
        low = np.cumsum(padded * (_POWERS & np.uint64((1 << 31) - 1)), axis=1)
        # A product with 2**31 only moves bits, as 2**61 counts as 1.
        high = _reduce(high)
        self.within = _reduce((((high << np.uint64(31)) & _LOW) | (high >> np.uint64(30))) + _reduce(low))
        self.scale = _powers(pow(BASE, BLOCK, PRIME), blocks)
        self.before = _running_sums(times(self.within[:, -1], self.scale))

    def prefix(self, ends: np.ndarray) -> np.ndarray:
        """Hashes of the first ``ends`` characters."""
        block, last = ends // BLOCK, ends % BLOCK - 1
        inside = np.where(last >= 0, self.within[np.minimum(block, len(self.within) - 1), last], np.uint64(0))
        return _reduce(self.before[block] + times(inside, self.scale[np.minimum(block, len(self.scale) - 1)]))

    def span(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of spans; equal texts have equal ones, wherever they stand."""
        return times(_reduce(self.prefix(ends) + _LOW - self.prefix(starts)), inverse_power(starts))

    def common_extension(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many characters from position a on equal those from b on, ``most`` at the most."""
        known, possible = np.zeros(len(a), np.int64), np.array(most, np.int64)
        while (known < possible).any():
            tried = (known + possible + 1) // 2
            same = self.span(a, a + tried) == self.span(b, b + tried)
            known, possible = np.where(same, tried, known), np.where(same, possible, tried - 1)
        return known


def _laid_out(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All code points, WINDOW zeros before each text, and the texts' starts and ends."""
    texts = [t or "" for t in texts]
    gap = "\0" * WINDOW
    codes = np.frombuffer((gap + gap.join(texts)).encode("utf-32-le"), "<u4")
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths + WINDOW)
    return codes, ends - lengths, ends


def _numbered(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """counts[i] items of each i: the i of every item, and its number from 0 there."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def even_steps(lengths: np.ndarray) -> np.ndarray:
    """Distance of the evenly spaced prefixes: the power of two that gives 8 to 16 of them,
    or 1 in shorter texts."""
    return 1 << np.maximum(np.frexp(np.maximum(lengths - 1, 0).astype(np.float64))[1].astype(np.int64) - 4, 0)


def fingerprints(texts: Sequence[str | None]) -> list[str]:
    """Fingerprints of texts, as base64 of places: first (level, length), then the evenly
    spaced places and the kept ones with the hashes of the text before them, then the end."""
    codes, starts, ends = _laid_out(texts)
    hashes = PrefixHashes(codes)
    # Hash of the WINDOW characters before each position, by doubling.
    rolled = codes.astype(np.uint64) + np.uint64(1)
    step = 1
    while step < WINDOW:
        rolled[step:] = rolled[step:] * np.uint64(pow(0x9E3779B97F4A7C15, step, 1 << 64)) + rolled[:-step]
        step *= 2
    rolled = mix(rolled)
    places = np.flatnonzero(rolled < np.uint64(1 << 63)) + 1
    levels = 64 - np.frexp(rolled[places - 1].astype(np.float64))[1]
    owner = np.searchsorted(starts, places, "right") - 1
    inside = (owner >= 0) & (places > starts[owner]) & (places < ends[owner])
    places, levels, owner = places[inside], levels[inside].astype(np.int64), owner[inside]
    n = len(starts)
    # Per text, the least level at which few enough places are left.
    held = np.bincount(owner * 66 + levels, minlength=n * 66).reshape(n, 66)
    level = np.maximum((np.cumsum(held[:, ::-1], axis=1)[:, ::-1] > MOST_PLACES).sum(axis=1), 1)
    kept = levels >= level[owner]
    places, levels, owner = places[kept], levels[kept], owner[kept]

    sizes = ends - starts
    even = sizes // even_steps(sizes)
    count = np.bincount(owner, minlength=n) + even + 2
    first = np.cumsum(count) - count
    out = np.zeros(count.sum(), PLACE)
    out["at"][first], out["value"][first] = level, sizes

    def fill(at: np.ndarray, text: np.ndarray, places: np.ndarray, above: np.ndarray) -> None:
        out["at"][at] = places
        out["value"][at] = hashes.span(starts[text], starts[text] + places) | (above.astype(np.uint64) << _LEVEL_BITS)

    text, nth = _numbered(even)
    fill(first[text] + 1 + nth, text, (nth + 1) * even_steps(sizes)[text], np.zeros(len(text)))
    _, nth = _numbered(count - even - 2)
    fill(first[owner] + 1 + even[owner] + nth, owner, places - starts[owner], np.minimum(levels - level[owner], 7))
    fill(first + count - 1, np.arange(n), sizes, np.full(n, 7))
    data = out.tobytes()
    return [base64.b64encode(data[a * PLACE.itemsize:b * PLACE.itemsize]).decode()
            for a, b in zip(first, first + count)]


def _pieces(places: np.ndarray, count: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans between the places that are left at the given levels: text, hash and length."""
    first = np.cumsum(count) - count
    owner, nth = _numbered(count)
    sizes = places["value"][first].astype(np.int64)
    above = (places["value"] >> _LEVEL_BITS).astype(np.int64)
    kept = (nth > (sizes // even_steps(sizes))[owner]) & (places["at"][first][owner] + above >= levels[owner])
    kept[first + count - 1] = True
    places, owner = places[kept], owner[kept]
    at, value = places["at"].astype(np.int64), places["value"] & _LOW
    new = np.diff(owner, prepend=-1) != 0
    start = np.where(new, 0, np.roll(at, 1))
    before = np.where(new, np.uint64(0), np.roll(value, 1))
    return owner, times(_reduce(value + _LOW - before), inverse_power(start)), at - start


def _common_prefixes(places: list[np.ndarray], counts: list[np.ndarray]) -> np.ndarray:
    """Characters from the start on that both texts of each pair surely share, found by
    binary search over their evenly spaced prefixes."""
    first = [np.cumsum(c) - c for c in counts]
    sizes = [p["value"][f].astype(np.int64) for p, f in zip(places, first)]
    steps = [even_steps(s) for s in sizes]
    step = np.maximum(*steps)
    known, possible = np.zeros(len(step), np.int64), np.minimum(*sizes) // step
    while (known < possible).any():
        tried = (known + possible + 1) // 2
        # Where nothing is left to try, place 0 may be compared; its outcome changes nothing.
        x, y = (p["value"][f + tried * (step // s)] for p, f, s in zip(places, first, steps))
        known, possible = np.where((x == y) & (known < possible), tried, known), \
            np.where((x == y) | (known >= possible), possible, tried - 1)
    return known * step


def shared_parts(a: Sequence[str], b: Sequence[str]) -> np.ndarray:
    """Likeness of fingerprints: the share of both texts' characters in spans that they share,
    or in their common start if that is longer."""
    if not len(a):
        return np.zeros(0)
    decoded = [[base64.b64decode(f) for f in side] for side in (a, b)]
    counts = [np.array([len(d) // PLACE.itemsize for d in side], np.int64) for side in decoded]
    places = [np.frombuffer(b"".join(side), PLACE) for side in decoded]
    heads = [p[np.cumsum(c) - c] for p, c in zip(places, counts)]
    levels = np.maximum(heads[0]["at"], heads[1]["at"]).astype(np.int64)
    (own_a, hash_a, size_a), (own_b, hash_b, size_b) = (_pieces(p, c, levels) for p, c in zip(places, counts))
    keys = np.concatenate([hash_a, hash_b]) + mix(np.concatenate([own_a, own_b]).astype(np.uint64) + np.uint64(1))
    _, index, place = np.unique(keys, return_index=True, return_inverse=True)
    times_a = np.bincount(place[:len(own_a)], minlength=len(index))
    times_b = np.bincount(place[len(own_a):], minlength=len(index))
    shared = np.minimum(times_a, times_b) * np.concatenate([size_a, size_b])[index]
    common = np.bincount(np.concatenate([own_a, own_b])[index], weights=shared, minlength=len(a))
    common = np.maximum(common, _common_prefixes(places, counts))
    total = (heads[0]["value"] + heads[1]["value"]).astype(np.float64)
    return np.where(total > 0, 2 * common / np.maximum(total, 1), 1.0)


def common_starts(a: Sequence[str | None], b: Sequence[str | None]) -> np.ndarray:
    """Characters that the texts of each pair have in common from their starts on."""
    codes, starts, ends = _laid_out([*a, *b])
    n, size = len(a), ends - starts
    return PrefixHashes(codes).common_extension(starts[:n], starts[n:], np.minimum(size[:n], size[n:]))


def fingerprint(docs: DataFrame, columns: Sequence[str] = ("text",), likeness: Mapping[str, tuple[str, str]] | None = None,
                common_start: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace each text column named by its fingerprint; all other columns stay.

    Equal texts have equal fingerprints, and a null text that of an empty one.  A fingerprint
    has at most 930 characters, however long the text.  ``likeness`` names new columns, each for
    how much two of the fingerprints' texts share, from 0 to 1 (equal); ``common_start``
    others, for how many characters two of the texts have in common from their start on.  A new
    column replaces one of the same name.  Rows stay in place: no shuffle.
    """
    near, common = likeness or {}, common_start or {}
    new = [StructField(c, DoubleType()) for c in near] + [StructField(c, LongType()) for c in common]
    schema = StructType([StructField(f.name, StringType()) if f.name in columns else f
                         for f in docs.schema if f.name not in {*near, *common}] + new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, columns[0], max_bytes=SLICE):
            texts = {c: part.column(c).to_pylist() for c in columns}
            found = {c: fingerprints(t) for c, t in texts.items()}
            found |= {c: shared_parts(found[a], found[b]) for c, (a, b) in near.items()}
            found |= {c: common_starts(texts[a], texts[b]) for c, (a, b) in common.items()}
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[f.name]) if f.name in found else part.column(f.name) for f in schema], schema.names)

    return docs.mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints' texts share, from 0 to 1 (equal); null if one is null."""

    @F.pandas_udf("double")
    def shared(x: pd.Series, y: pd.Series) -> pd.Series:
        both = x.notna() & y.notna()
        out = pd.Series(np.nan, index=x.index, dtype="float64")
        out[both] = shared_parts(x[both].tolist(), y[both].tolist())
        return out.astype("Float64").where(both)

    return shared(a, b)
