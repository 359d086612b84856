"""A quality classifier: histogram gradient-boosted trees over text statistics.

Trees of fixed depth are stored as flat arrays, level by level, so that a whole batch
of documents walks down all trees with array indexing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgrid.llm.textstats import COUNTS, document_counts
from recallgrid.session import scratch_path

BINS = 64
#: The fit uses at most about this many labelled documents, chosen by a hash of the id.
TRAINING_ROWS = 40_000


def features(counts: np.ndarray) -> np.ndarray:
    """Ratios of the COUNTS, one row per document, so that length alone decides little."""
    c = dict(zip(COUNTS, counts.T.astype(float)))
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["n_chars"], 1)
    per_word = ["word_chars", "n_symbols", "n_repeat_words", "n_stops", "n_shouts", "n_commas", "n_distinct_words",
                "n_doubled_words", "n_long_words", "n_short_words", "n_common_words", "n_lines"]
    per_char = ["n_letters", "n_digits", "n_accented"]
    return np.stack([np.log1p(c["n_words"]), *(c[k] / words for k in per_word), *(c[k] / chars for k in per_char),
                     c["n_upper"] / np.maximum(c["n_letters"], 1),
                     c["n_dup_lines"] / np.maximum(c["n_lines"], 1)], 1)


@dataclass
class Trees:
    """Node k of a tree has the children 2k + 1 and 2k + 2; a row goes right if its
    feature exceeds the node's threshold."""

    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes
    value: np.ndarray      # trees x leaves
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        total = np.full(len(x), self.base)
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(int(np.log2(inner + 1))):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
              ridge: float = 2.0, least: int = 8) -> Trees:
    """Boost trees on the log loss.  Splits are searched over histograms of BINS
    quantile bins; without rows, or with one label only, the score is constant."""
    inner = 2 ** depth - 1
    mean = float(np.clip((y.sum() + 0.5) / (len(y) + 1), 1e-3, 1 - 1e-3))
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                  np.zeros((trees, inner + 1)), float(np.log(mean / (1 - mean))))
    if len(y) < 2 * least or y.min() == y.max():
        return model
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, v, "left") for e, v in zip(edges, x.T)], 1)
    n_features = x.shape[1]
    cells = binned + np.arange(n_features) * BINS
    score = np.full(len(y), model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, hessian = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * (n_features * BINS) + cells).ravel()
            g, h, n = (np.bincount(at, np.repeat(v, n_features), width * n_features * BINS).reshape(
                width, n_features, BINS).cumsum(2) for v in (gradient, hessian, np.ones(len(y))))
            gain = g ** 2 / (h + ridge) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + ridge) \
                - g[..., -1:] ** 2 / (h[..., -1:] + ridge)
            gain[(n < least) | (n[..., -1:] - n < least)] = 0
            best = gain[..., :-1].reshape(width, -1).argmax(1)
            f, b = np.divmod(best, BINS - 1)
            useful = gain[np.arange(width), f, b] > 1e-6
            model.feature[t, first:first + width] = f
            model.threshold[t, first:first + width] = np.where(useful, edges[f, b], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), model.feature[t, node]] > model.threshold[t, node])
        leaf = node - inner
        model.value[t] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, hessian, inner + 1) + ridge)
        score += model.value[t, leaf]
    return model


def score_quality(docs: DataFrame, labels: DataFrame, may_train: Column, id_column: str = "doc_id",
                  text_column: str = "text", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score the whole text of every document: doc_id and score, the probability of
    label 1, one row per input row.

    labels(doc_id, label): 0 or 1, others and nulls are ignored.  may_train, over doc_id,
    says whose labels the fit may see.  Null and empty texts get the score of an empty
    text; repeated rows score alike; other columns are left out.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "features")
    document_counts(docs, id_column, text_column).write.parquet(path)
    counted = spark.read.parquet(path)
    known = labels.select("doc_id", "label").where("label in (0, 1)").where(may_train)
    share = training_rows / max(known.count(), training_rows)
    # The hash picks the same documents on every run, with any partitions.
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = counted.dropDuplicates(["doc_id"]).join(sample, "doc_id").orderBy("doc_id").toPandas()
    model = fit_trees(features(rows[COUNTS].to_numpy()), rows["label"].to_numpy(float))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch.column(c).to_numpy() for c in COUNTS], 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.predict(features(counts)))], ["doc_id", "score"])

    return counted.mapInArrow(run, "doc_id long, score double")
