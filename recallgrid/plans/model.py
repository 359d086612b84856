"""A recall-reason sentence model learned from the accumulated dataset.

The sentence depends on fields the example input does not carry (the
inspection item), so it is learned as a back-off table: for each input the
most frequent sentence seen with the same inspection result and product
type, else with the same inspection result, else with a result of the same
shape (digits masked), else the most frequent sentence overall.  Training is a pair of grouped counts with ``max_by``
(partial aggregates, no per-key collections), and prediction is a chain
of equi-joins, so both scale with the dataset.  Inputs are split by a hash
of their canonical JSON, keeping every copy of an input on one side, and
held-out exact-match accuracy is reported against the overall-mode
baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jsontext import canonical_json

RESULT_KEY = "검사결과"
TYPE_KEY = "제품유형"
# Back-off levels, most specific first.  ``_shape`` is the result text with
# every digit replaced, so '33.266 mg/kg' and '4.1 mg/kg' share a shape.
LEVELS = [("result_type", ["_result", "_type"]), ("result", ["_result"]),
          ("shape_type", ["_shape", "_type"]), ("shape", ["_shape"])]


def example_features(examples: DataFrame) -> DataFrame:
    """Canonical input and the fields the model conditions on."""
    v = F.try_parse_json(F.col("input_data"))
    return examples.where(F.col("output_text").isNotNull()).select(
        canonical_json(F.col("input_data")).alias("_input"),
        F.coalesce(F.try_variant_get(v, f"$['{RESULT_KEY}']", "string"), F.lit("")).alias("_result"),
        F.coalesce(F.try_variant_get(v, f"$['{TYPE_KEY}']", "string"), F.lit("")).alias("_type"),
        F.col("output_text")).withColumn("_shape", F.regexp_replace(F.col("_result"), "[0-9]+", "9"))


def split(features: DataFrame, test_fraction: float = 0.2, seed: int = 17):
    """Deterministic train/test split by hash of the canonical input."""
    bucket = F.pmod(F.xxhash64(F.col("_input"), F.lit(seed)), F.lit(1000))
    is_test = bucket < F.lit(int(test_fraction * 1000))
    return features.where(~is_test), features.where(is_test)


def fit(train: DataFrame) -> dict[str, DataFrame]:
    """Most frequent sentence per back-off level (ties: least sentence)."""
    model = {}
    for name, keys in LEVELS:
        counts = train.groupBy(*keys, "output_text").agg(F.count(F.lit(1)).alias("_n"))
        model[name] = counts.groupBy(*keys).agg(
            F.max_by("output_text", F.struct(F.col("_n"), F.lit(0) - F.length("output_text"))).alias(f"_p_{name}"))
    counts = train.groupBy("output_text").agg(F.count(F.lit(1)).alias("_n"))
    model["mode"] = counts.agg(F.max_by("output_text", F.struct(F.col("_n"), F.col("output_text")))
                               .alias("_p_mode"))
    return model


def predict(model: dict[str, DataFrame], features: DataFrame) -> DataFrame:
    out = features
    for name, keys in LEVELS:
        out = out.join(model[name], keys, "left")
    # The overall mode is a single sentence.
    mode = model["mode"].first()[0]
    out = out.withColumn("_p_mode", F.lit(mode).cast("string"))
    preds = [F.col(f"_p_{name}") for name, _ in LEVELS] + [F.col("_p_mode")]
    return out.withColumn("predicted", F.coalesce(*preds))


def evaluate(examples: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Held-out exact-match accuracy of the model and of the baseline."""
    train, test = split(example_features(examples), test_fraction)
    scored = predict(fit(train), test)
    return scored.agg(
        F.count(F.lit(1)).alias("test_examples"),
        F.avg((F.col("predicted") == F.col("output_text")).cast("double")).alias("model_accuracy"),
        F.avg((F.col("_p_mode") == F.col("output_text")).cast("double")).alias("baseline_accuracy"))
