"""Quality filtering by weak supervision.

Rules look at a text's statistics and vote good (1), bad (0) or abstain (-1).  None
is trusted: expectation-maximisation over all documents estimates how often each
rule votes good or bad on good and on bad documents, and a document is kept by its
posterior probability of being good, not by passing every rule.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgrid.llm.textstats import document_counts
from recallgrid.session import scratch_path

GOOD, BAD, ABSTAIN = 1, 0, -1


def _between(value: Column, bad_below: float, good_from: float, good_to: float, bad_above: float) -> Column:
    """Good within an inner range, bad outside an outer one, no vote between them."""
    return (F.when((value < bad_below) | (value > bad_above), BAD)
            .when((value >= good_from) & (value <= good_to), GOOD).otherwise(ABSTAIN))


def quality_rules() -> dict[str, Column]:
    """The rules, by name, over the columns of ``document_counts``."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    per_word = lambda c: F.col(c) / words
    above = lambda value, limit: F.when(value > limit, BAD).otherwise(ABSTAIN)
    letters = (F.col("n_letters") + F.col("n_accented")) / F.greatest(F.col("word_chars"), F.lit(1))
    return {
        # What most texts of words have in common.
        "letters": F.when(letters < 0.77, BAD).when(letters > 0.88, GOOD).otherwise(ABSTAIN),
        "sentences": _between(per_word("n_stops"), 0.004, 0.02, 0.3, 0.5),
        "word_length": _between(per_word("word_chars"), 2, 3, 9, 13),
        # Single defects, whose absence says little.
        "symbols": above(per_word("n_symbols"), 0.2),
        "capitals": above(F.col("n_upper") / F.greatest(F.col("n_letters"), F.lit(1)), 0.5),
        "shouting": above(per_word("n_shouts"), 0.3),
        "repeated_words": above(per_word("n_doubled_words"), 0.2),
        "repeated_lines": above(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), 0.4),
    }


def fit_rules(votes: np.ndarray, weights: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Posterior probability of good for each row of votes.

    votes: distinct vote patterns, one column per rule; weights: documents with each.
    Given the class, rules vote independently.  At the start a document with a bad vote
    is probably bad; one more vote of each kind keeps rates off 0 and 1.
    """
    if not len(votes):
        return np.zeros(0)
    good = np.where((votes == BAD).any(1), 0.05, 0.95)
    hits = np.stack([votes == v for v in (ABSTAIN, BAD, GOOD)], 2).astype(float)
    for _ in range(rounds):
        log_odds = np.zeros(len(votes))
        for side, sign in ((good, 1), (1 - good, -1)):
            mass = weights * side
            rates = (np.einsum("p,prv->rv", mass, hits) + 1) / (mass.sum() + 3)
            log_odds += sign * (np.log((mass.sum() + 1) / (weights.sum() + 2)) + np.einsum("prv,rv->p", hits, np.log(rates)))
        new = 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return good


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  keep_from: float = 0.5) -> DataFrame:
    """Keep or drop every document by its posterior probability of good quality.

    Returns one row per input row: doc_id, its counts, base_failed (fewer than ten
    words, or over a fifth of them in repeated passages), good (the posterior) and kept
    (not base_failed, and good >= keep_from).  Null and empty texts fail the base
    rules.  Repeated rows are judged alike; other columns are left out.

    The fit sees every document that passes the base rules, as counts of distinct vote patterns, of which there are
    at most three to the power of the number of rules.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "counts")
    rules = quality_rules()
    document_counts(docs, id_column, text_column).withColumn("votes", F.array(*rules.values())) \
        .withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")).write.parquet(path)
    counted = spark.read.parquet(path)
    # The base rules decide on the others, which would only teach what those already catch.
    patterns = counted.where("not base_failed").groupBy("votes").count().collect()
    seen = sorted((tuple(r["votes"]), r["count"]) for r in patterns)
    posterior = fit_rules(np.array([v for v, _ in seen]), np.array([n for _, n in seen], float))
    fitted = spark.createDataFrame([(list(v), float(p)) for (v, _), p in zip(seen, posterior)],
                                   "votes array<int>, good double")
    judged = counted.join(F.broadcast(fitted), "votes", "left").fillna(0.0, ["good"])
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("good") >= keep_from)).drop("votes")
