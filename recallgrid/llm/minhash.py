"""Near-duplicate documents by fast similarity sketching.

A document is the set of its word shingles.  Its sketch has SKETCH_SIZE
coordinates.  In each round every shingle is thrown into one random coordinate,
and a coordinate keeps the least shingle of the first round that reached it; after
SKETCH_SIZE rounds, round SKETCH_SIZE + i throws all shingles into coordinate i.  So
every coordinate of any non-empty set is filled, two sets agree in a coordinate with
a probability of their Jaccard similarity, and the share of equal coordinates is at
least as concentrated as with independent permutations, while a set of n shingles
costs about n + SKETCH_SIZE * log(SKETCH_SIZE) steps.

Groups of consecutive coordinates form bands; documents that share a band are
candidates, and links are confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallgrid.llm.links import linked_groups, only_ids, pair_ends
from recallgrid.llm.textarrays import Texts, mix, text_slices
from recallgrid.session import scratch_path

SKETCH_SIZE = 1024  # a power of two
#: Texts that are sketched at a time: 2 MB for each array over their sketches.
SKETCHED_ROWS = 256
BAND_ROWS = 5
#: Chance that a pair just at the threshold shares no band.
MISSED_PAIRS = 1e-7
#: Standard deviations by which a sketch may understate the similarity of a pair.
SIGMAS = 4.5

_ROUND_SALT = 0xD1342543DE82EF95
_ROUND_BITS = 44  # a coordinate's value: the round, then the shingle's hash in it


def sketches(values: np.ndarray, offsets: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """Sketch of each non-empty set values[offsets[i]:offsets[i + 1]], one row per set."""
    sets = len(offsets) - 1
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full(sets * size, empty, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(offsets))
    done, many = 0, 1
    while len(values) and done < 2 * size:
        many = min(many, 2 * size - done)
        rounds = np.arange(done, done + many, dtype=np.uint64)[:, None]
        h = mix(values + rounds * np.uint64(_ROUND_SALT))
        place = np.where(rounds < size, (h >> np.uint64(_ROUND_BITS)) & np.uint64(size - 1), rounds - np.uint64(size))
        at = (owner * size + place.astype(np.int64)).ravel()
        value = ((h & np.uint64((1 << _ROUND_BITS) - 1)) | (rounds << np.uint64(_ROUND_BITS))).ravel()
        free = np.flatnonzero(out[at] > value)
        np.minimum.at(out, at[free], value[free])
        done += many
        open_sets = (out.reshape(sets, size) == empty).any(1)
        left = open_sets[owner]
        values, owner = values[left], owner[left]
        many = max(1, 200_000 // max(1, len(values)))
    return out.reshape(sets, size)


def bands_for(similarity: float, rows: int = BAND_ROWS) -> int:
    """How many bands find a pair of this similarity but for MISSED_PAIRS."""
    return math.ceil(math.log(MISSED_PAIRS) / math.log1p(-similarity ** rows))


def _planes(sketch: np.ndarray) -> np.ndarray:
    """Two bits of each coordinate, as two bit planes in 64-bit integers."""
    bits = [np.packbits((sketch >> np.uint64(k)) & np.uint64(1) != 0, axis=1) for k in (0, 1)]
    return np.concatenate(bits, axis=1).view("<i8")


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.int64)))


def _sketched(batches: Iterator[pa.RecordBatch], words: int, bands: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, max_bytes=1 << 18, max_rows=SKETCHED_ROWS):
        texts = Texts(batch.column("text"), lower=True)
        values, offsets = texts.shingles(words)
        n = np.diff(offsets)
        full = np.flatnonzero(n > 0)
        sums = np.zeros(len(values) + 1, np.uint64)
        twice = []
        for salt in (1, 2):  # the set's own hash: 128 bits
            np.cumsum(mix(values ^ np.uint64(salt)), out=sums[1:])
            twice.append((sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64))
        found = sketches(values, np.concatenate([offsets[full], offsets[-1:]]))
        keys = np.zeros((len(full), bands), np.uint64)
        for row in range(BAND_ROWS):
            keys = mix(keys + found[:, row:bands * BAND_ROWS:BAND_ROWS])
        planes = _planes(found)
        kept = np.cumsum(n > 0)
        at = lambda width: np.concatenate([[0], kept * width])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n), pa.array(twice[0]), pa.array(twice[1]),
             _lists(keys.view(np.int64).ravel(), at(bands)), _lists(planes.ravel(), at(planes.shape[1]))],
            ["doc_id", "n_shingles", "set_1", "set_2", "keys", "signature"])


def _shingle_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        values, offsets = Texts(batch.column("text"), lower=True).shingles(words)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(values.view(np.int64), offsets)],
                                         ["node", "shingles"])


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are similar.

    A-Z count as lower case.  Two documents are linked if the Jaccard similarity of
    their sets is at least ``similarity`` (to four decimals).  A text of fewer words is
    one shingle; a text without words, or null, has no shingle and no link.  Returns one
    row per input row: doc_id, n_shingles, component_id (smallest id reachable over
    links, its own included) and kept (doc_id = component_id).  Repeated rows stay and
    agree; a row with a null id has null component_id and is not kept.  Other columns of
    ``docs`` are left out.
    """
    spark = docs.sparkSession
    bands = bands_for(similarity)
    percent = round(similarity * 10_000)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    path = scratch_path(spark, "sketches")
    texts.mapInArrow(lambda b: _sketched(b, words, bands),
                     "doc_id long, n_shingles long, set_1 long, set_2 long, keys array<long>, signature array<long>") \
        .write.parquet(path)
    sketched = spark.read.parquet(path)

    # Documents with equal sets are one class, represented by its smallest id.
    classes = sketched.where("n_shingles > 0 and doc_id is not null").groupBy("set_1", "set_2", "n_shingles").agg(
        F.min("doc_id").alias("node")).checkpoint()
    chosen = sketched.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi") \
        .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("node"), "keys", "signature", "n_shingles")
    items_path = scratch_path(spark, "classes")
    chosen.withColumn("signature", F.struct(F.col("signature").alias("planes"), F.col("n_shingles").alias("n"))) \
        .drop("n_shingles").write.parquet(items_path)

    # Of two unequal bits each, three quarters of unequal coordinates show.
    unequal = (1 - similarity) * 0.75
    most = (unequal + SIGMAS * math.sqrt(unequal * (1 - unequal) / SKETCH_SIZE)) * SKETCH_SIZE
    longs = SKETCH_SIZE // 64

    def close(x: str, y: str):
        plane = lambda side, i: F.get(f"{side}.planes", F.lit(i))
        differ = [F.bit_count(plane(x, i).bitwiseXOR(plane(y, i)).bitwiseOR(
            plane(x, i + longs).bitwiseXOR(plane(y, i + longs)))) for i in range(longs)]
        # Sets whose sizes differ too much can't be similar enough.
        sizes = F.least(f"{x}.n", f"{y}.n") * 10_000 >= F.greatest(f"{x}.n", f"{y}.n") * percent
        return sizes & (reduce(lambda a, b: a + b, differ) <= int(most))

    def confirm(pairs: DataFrame) -> DataFrame:
        ends = pair_ends(pairs, "doc_id").checkpoint()
        sets = only_ids(texts, ends, "doc_id").dropDuplicates(["doc_id"]) \
            .mapInArrow(lambda b: _shingle_sets(b, words), "node long, shingles array<long>").checkpoint()
        joined = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("in_a")), "a") \
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("in_b")), "b")
        shared = F.size(F.array_intersect("in_a", "in_b")).cast("long")
        union = F.size("in_a") + F.size("in_b") - shared
        return joined.where(shared * 10_000 >= union * percent).select("a", "b")

    groups = linked_groups(spark.read.parquet(items_path), bands, close, confirm)
    labels = classes.join(groups, "node", "left").select(
        "set_1", "set_2", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    found = sketched.select("doc_id", "n_shingles", "set_1", "set_2").join(
        labels, ["set_1", "set_2", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
