"""Whitening of embeddings: their strongest directions, each scaled to unit variance.

Spark sums the vectors and then the products of the centred vectors; only the covariance
matrix, whose size depends on the vectors' length alone, comes to the driver.  Its leading
eigenvectors are found by contour integration (FEAST): for an interval of eigenvalues,

    projector = 1 / (2 pi i) * integral of (z I - V)**-1 dz   around the interval,

where a few points of a circle and one linear solve at each stand for the integral.  The
projected vectors span the components, and a Rayleigh-Ritz step extracts them.  Inertia counts
(how many pivots of V - s I are negative) choose the interval and verify that none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgrid.llm.links import stored

#: Points on the upper half of the circle around the interval.
NODES = 8
ROUNDS = 40
#: Directions with less of the whole variance than this are rounding, not components.
LEAST_SHARE = 1e-13


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        norm = np.linalg.norm(v)
        if norm:
            v /= norm
            a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix."""
    smallest = np.finfo(float).tiny ** 0.5
    positive, pivot = 0, 1.0
    for a, b in zip(diagonal, np.concatenate([[0.0], beside])):
        pivot = a - shift - b * b / pivot
        if abs(pivot) < smallest:
            pivot = -smallest
        positive += pivot > 0
    return positive


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix, falling, and their unit vectors.

    There are fewer if the matrix has fewer that aren't zero up to rounding.
    """
    size, trace = len(matrix), float(np.trace(matrix))
    if not size or trace <= 0:
        return np.zeros(0), np.zeros((size, 0))
    matrix = matrix / trace
    bands = tridiagonal(matrix)
    count = min(count, count_above(*bands, LEAST_SHARE))
    top = 1 + 1e-9
    while count_above(*bands, top / 1.1) == 0:
        top /= 1.1
    low, high = LEAST_SHARE, top
    # A lower end with ``count`` eigenvalues above it, or a few more if some are equal.
    while count_above(*bands, low) > count and high - low > 1e-14:
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(*bands, middle) >= count else (low, middle)
    wanted = count_above(*bands, low)

    centre, radius = (low + top) / 2, (top - low) / 2
    points = np.exp(1j * np.pi * (np.arange(NODES) + 0.5) / NODES)
    width = min(size, wanted + max(8, wanted // 2))
    rng = np.random.default_rng(11)
    basis = rng.standard_normal((size, width))
    while True:
        for _ in range(ROUNDS):
            projected = sum((radius * p * np.linalg.solve((centre + radius * p) * np.eye(size) - matrix, basis)).real
                            for p in points) / NODES
            basis = np.linalg.qr(projected)[0]
            small = basis.T @ matrix @ basis
            values, turned = np.linalg.eigh((small + small.T) / 2)
            basis = basis @ turned
            inside = values > low
            off = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0)
            found = inside.sum() == wanted and off < 1e-15 * size
            if found:
                break
        if found or width == size:
            break
        width = min(size, 2 * width)  # some are missing or not yet exact: look in a wider space
        basis = np.concatenate([basis, rng.standard_normal((size, width - basis.shape[1]))], axis=1)
    order = np.argsort(-values)[:count]
    return values[order] * trace, basis[:, order]


def _arrays(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, vector: str, measure) -> np.ndarray:
    """The sum over all rows of ``measure``, which maps a block of vectors to one flat array.

    Every task adds up its own rows, and tasks' sums are added place by place.
    """
    whole = rows.schema[vector].dataType.elementType.typeName() == "long"
    kind = pa.int64() if whole and measure is _plain_sum else pa.float64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = measure(_arrays(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(kind))], ["sums"])

    each = rows.select(vector).mapInArrow(run, f"sums array<{'long' if kind == pa.int64() else 'double'}>")
    found = each.select(F.posexplode("sums").alias("place", "part")).groupBy("place").agg(F.sum("part").alias("total")) \
        .orderBy("place").collect()
    return np.array([r["total"] for r in found])


def _plain_sum(x: np.ndarray) -> np.ndarray:
    return x.sum(axis=0)


def covariance(rows: DataFrame, vector: str, count: int, mean: np.ndarray) -> np.ndarray:
    """Covariance of stored vectors around their mean, with divisor ``count``."""
    total = _summed(rows, vector, lambda x: ((x - mean).T @ (x - mean)).ravel())
    return total.reshape(len(mean), len(mean)) / count


def exact_deviation(vectors: np.ndarray, count: int, sums: np.ndarray) -> list[int | None]:
    """Sum of (count * x - sums) squared per vector of whole numbers; None if no long holds it."""
    apart = vectors.astype(float) * count - sums
    if (apart ** 2).sum(axis=1).max(initial=0) < 2.0 ** 62 and np.abs(vectors).max(initial=0) * float(count) < 2.0 ** 62:
        return ((vectors * count - sums) ** 2).sum(axis=1).tolist()
    sums = [int(s) for s in sums]
    found = (sum((count * x - s) ** 2 for x, s in zip(v, sums)) for v in vectors.tolist())
    return [d if d < 1 << 63 else None for d in found]


def whiten(vectors: DataFrame, components: int = 8, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Project every vector on the strongest components, each scaled to unit variance.

    Returns per row: vec_id; whitened, one double per component, by falling variance; and
    deviation, for vectors of whole numbers (array<long>) the exact sum of
    (n * x - sums) ** 2 over their parts, or null if that exceeds a long, as it is for other
    vectors.  The same in all rows are n, the number of vectors; explained, each component's
    share of the whole variance; and identity_error, the largest distance of an entry
    of the results' covariance from the identity matrix.

    Vectors that are null or empty or hold null or non-finite parts are left out, as are those
    of another length than most (ties: than the longest).  There are fewer components if the
    vectors vary in fewer directions, and none if all are equal.  Repeated rows count as often
    as they occur, and other columns are left out.
    """
    spark = vectors.sparkSession
    whole = vectors.schema[vector_column].dataType.elementType.typeName() in ("long", "integer", "short", "byte")
    finite: Column = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf"))
    usable = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast(f"array<{'long' if whole else 'double'}>").alias("vector")) \
        .where(F.forall("vector", finite) & (F.size("vector") > 0))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    id_type = usable.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, whitened array<double>, deviation long"
    last = "n long, explained array<double>, identity_error double"
    if lengths is None:
        return spark.createDataFrame([], f"{schema}, {last}")
    usable, n = usable.where(F.size("vector") == lengths["length"]), lengths["count"]

    sums = _summed(usable, "vector", _plain_sum)
    mean = sums / n
    spread = covariance(usable, "vector", n, mean)
    variances, directions = leading_eigenpairs(spread, components)
    scaled = directions / np.sqrt(variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _arrays(batch.column("vector"))
                deviation = exact_deviation(x, n, sums) if whole else [None] * len(x)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(list((x - mean) @ scaled), pa.list_(pa.float64())),
                     pa.array(deviation, pa.int64())], ["vec_id", "whitened", "deviation"])

    found = stored(usable.mapInArrow(run, schema), "whitened")
    error = None
    if len(variances):
        centre = _summed(found, "whitened", _plain_sum) / n
        error = float(np.abs(covariance(found, "whitened", n, centre) - np.eye(len(variances))).max())
    share = F.lit((variances / np.trace(spread)).tolist()).cast("array<double>") if len(variances) else F.array().cast("array<double>")
    return found.select("*", F.lit(n).cast("long").alias("n"), share.alias("explained"),
                        F.lit(error).cast("double").alias("identity_error"))
