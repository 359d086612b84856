"""Exact nearest neighbours over lists of close vectors.

Centroids from a bounded sample cut the vectors into lists, and of each list the distance from
its centroid to its farthest vector is known.  A query first searches the list of its nearest
centroid.  By the triangle inequality, the neighbours found there rule out lists that are too
far away to hold a nearer one; it then searches all others, however many they are.  Long lists
are cut into chunks, which tasks search separately.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallgrid.session import scratch_path

#: The centroids are fitted on at most about so many vectors, chosen by a hash of the id.
SAMPLE_VECTORS = 20_000
#: A query has a row for each list that it searches, so lists are few and long.
LIST_VECTORS = 16_384
MIN_LISTS, MAX_LISTS = 64, 2_000
CHUNK = 32_768


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between the rows of a and b, fast but rounded."""
    return np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T, 0)


def balanced_centroids(points: np.ndarray, most: int, seed: int = 5) -> np.ndarray:
    """Split points by k-means again and again until no part has over ``most`` of them."""
    rng, out, todo = np.random.default_rng(seed), [], [points]
    while todo:
        part = todo.pop()
        kinds = np.unique(part, axis=0)
        if len(part) <= most or len(kinds) == 1:
            out.append(part.mean(0))
            continue
        centres = kinds[rng.choice(len(kinds), min(8, len(kinds), -(-len(part) // most)), replace=False)]
        for _ in range(8):
            at = distances(part, centres).argmin(1)
            centres = np.stack([part[at == k].mean(0) if (at == k).any() else c for k, c in enumerate(centres)])
        at = distances(part, centres).argmin(1)
        if len(np.unique(at)) == 1:  # rounding hides what little differs
            out.append(part.mean(0))
        else:
            todo += [part[at == k] for k in np.unique(at)]
    return np.array(out).reshape(-1, points.shape[1])


def _in_own_list(centroids: np.ndarray):
    """Add to each vector the list of its nearest centroid, and how far that is."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = np.stack(batch.column("vector").to_numpy(zero_copy_only=False))
                own = distances(vectors, centroids).argmin(1)
                far = np.sqrt(((vectors - centroids[own]) ** 2).sum(1))
                yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), pa.array(far), *batch.columns],
                                                 ["list", "far", *batch.schema.names])
    return run


def _in_open_lists(centroids: np.ndarray, radii: np.ndarray):
    """Give each query a row for every other list that may hold a vector within its ``reach``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                vectors = np.stack(batch.column("vector").to_numpy(zero_copy_only=False))
                far = np.stack([np.sqrt(((centroids - v) ** 2).sum(1)) for v in vectors])
                reach = batch.column("reach").to_numpy(zero_copy_only=False)[:, None]
                ruled_out = far - radii > reach + 1e-9 * (far + radii)  # rounding rules out none
                ruled_out[np.arange(len(vectors)), batch.column("list").to_numpy(zero_copy_only=False)] = True
                row, place = np.nonzero(~ruled_out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place.astype(np.int32)), *(batch.column(c).take(pa.array(row)) for c in ("vec_id", "vector"))],
                    ["list", "vec_id", "vector"])
    return run


def _search_chunk(count: int):
    def run(queries: pa.Table, stored: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not queries.num_rows or not stored.num_rows:
            return schema.empty_table()
        ids = stored.column("vec_id").to_numpy()
        vectors = np.stack(stored.column("vector").to_numpy())
        query_ids = queries.column("vec_id").to_numpy()
        asked = np.stack(queries.column("vector").to_numpy())
        # By so much, fast distances may misplace a vector.
        longest = np.sqrt((vectors ** 2).sum(1).max())
        rounding = 4 * np.finfo(float).eps * vectors.shape[1] * (np.sqrt((asked ** 2).sum(1)) + longest) ** 2
        out = []
        for start in range(0, len(asked), 64):
            for i, fast in enumerate(distances(asked[start:start + 64], vectors), start):
                fast[ids == query_ids[i]] = np.inf
                near = np.arange(len(fast))
                if len(fast) > count:  # all that may tie with the last one stay for the order by id
                    near = np.flatnonzero(~(fast > np.partition(fast, count - 1)[count - 1] + rounding[i]))
                near = near[ids[near] != query_ids[i]]
                d = np.sqrt(((vectors[near] - asked[i]) ** 2).sum(1))
                best = np.lexsort((ids[near], d))[:count]
                best = best[np.isfinite(d[best])]
                out.append((np.full(len(best), query_ids[i]), ids[near[best]], d[best]))
        return pa.table([np.concatenate(c) for c in zip(*out)], schema=schema)
    return run


def nearest_vectors(vectors: DataFrame, is_query, count: int = 10, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """The ``count`` nearest vectors of every query row, its own id excepted.

    is_query, a condition over vec_id, picks the queries.  Returns query_id, rank (from 1),
    vec_id and score, the Euclidean distance in double precision; ties go to the smaller id.
    The result is exact.  Vectors that are null, zero, or hold null or non-finite parts take
    no part, nor do those of another length than most, or with a null id; an id that repeats
    counts once.  Other columns are left out.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    path = scratch_path(spark, "vectors")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector")) \
        .where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)) \
        .dropDuplicates(["vec_id"]).write.parquet(path)
    usable = spark.read.parquet(path)
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    usable = usable.where(F.size("vector") == lengths["length"])
    total = lengths["count"]

    share = min(1.0, SAMPLE_VECTORS / total)
    sampled = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).orderBy("vec_id") \
        .select("vector").toPandas()["vector"]
    sample = np.stack(sampled.to_numpy()) if len(sampled) else np.zeros((1, lengths["length"]))
    lists = min(MAX_LISTS, max(MIN_LISTS, -(-total // LIST_VECTORS)))
    centroids = balanced_centroids(sample, -(-len(sample) // lists))
    in_list = "list int, far double, vec_id long, vector array<double>"
    placed = usable.mapInArrow(_in_own_list(centroids), in_list)
    radii = np.full(len(centroids), -np.inf)  # lists without a vector are never searched
    for row in placed.groupBy("list").agg(F.max("far").alias("radius")).collect():
        radii[row["list"]] = row["radius"]

    def found(asked: DataFrame) -> DataFrame:
        # One row per list: how many chunks its vectors and its queries are dealt to.
        chunks = lambda rows, name: rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias(name))
        sizes = F.broadcast(chunks(placed, "parts").join(chunks(asked, "sides"), "list").checkpoint())
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
        left = asked.join(sizes, "list").withColumn("side", own("sides")).withColumn("part", every("parts"))
        right = placed.join(sizes, "list").withColumn("part", own("parts")).withColumn("side", every("sides"))
        key = ["list", "part", "side"]
        return left.select(*key, "vec_id", "vector").groupBy(*key).cogroup(
            right.select(*key, "vec_id", "vector").groupBy(*key)).applyInArrow(
            _search_chunk(count), "query_id long, vec_id long, score double")

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    nearest = lambda rows: rows.withColumn("rank", rank).where(F.col("rank") <= count)
    queries = usable.where(is_query).mapInArrow(_in_own_list(centroids), in_list)
    near = nearest(found(queries)).select("query_id", "vec_id", "score").checkpoint()
    # Whoever has found too few looks everywhere.
    reach = near.groupBy("query_id").agg(F.max("score").alias("reach"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= count)
    open_queries = queries.join(reach, F.col("vec_id") == F.col("query_id"), "left").select(
        "list", "vec_id", "vector", F.coalesce("reach", F.lit(float("inf"))).alias("reach"))
    more = found(open_queries.mapInArrow(_in_open_lists(centroids, radii), "list int, vec_id long, vector array<double>"))
    return nearest(near.unionByName(more)).select("query_id", "rank", "vec_id", "score")
