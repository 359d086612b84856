"""Queries over the accumulated training dataset.

Example inputs are compared as JSON values: two texts are the same input
when they parse to equal values (escapes decoded, key order and spacing
ignored).  Texts that do not parse compare by exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.jsontext import INPUT_KEYS, GRADE_KEY, accept_repeated_keys, canonical_json, json_identity

IDENTITY = "_input_id"


def dataset_dedup(examples: DataFrame) -> DataFrame:
    """One row per distinct example with copy count and first/last creation."""
    accept_repeated_keys(examples.sparkSession)
    return examples.withColumn(IDENTITY, json_identity(F.col("input_data"))) \
        .groupBy(IDENTITY, "output_text").agg(
            F.min("id").alias("first_id"),
            F.min_by("input_data", "id").alias("input_data"),
            F.count(F.lit(1)).alias("copies"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at")) \
        .select("first_id", "input_data", "output_text", "copies",
                "first_created_at", "last_created_at")


def conflicting_examples(examples: DataFrame) -> DataFrame:
    """Inputs carrying more than one distinct output sentence.

    Repeats are collapsed to distinct (input, output) pairs first, so each
    input group holds only its distinct outputs.
    """
    accept_repeated_keys(examples.sparkSession)
    pairs = examples.withColumn(IDENTITY, json_identity(F.col("input_data"))) \
        .groupBy(IDENTITY, "output_text").agg(
            F.min("id").alias("_id"), F.min_by("input_data", "id").alias("_text"))
    return pairs.groupBy(IDENTITY).agg(
        F.min("_id").alias("first_id"),
        F.min_by("_text", "_id").alias("input_data"),
        F.count("output_text").alias("outputs"),
        F.array_sort(F.collect_list("output_text")).alias("output_texts")) \
        .where(F.col("outputs") >= 2) \
        .select("first_id", "input_data", "outputs", "output_texts")


def dataset_growth(examples: DataFrame) -> DataFrame:
    """Rows appended per calendar day and the running total.

    The running total is a window over the per-day aggregate, whose size is
    bounded by the number of calendar days, not by the number of examples.
    """
    daily = examples.where(F.col("created_at").isNotNull()) \
        .groupBy(F.to_date("created_at").alias("created_on")) \
        .agg(F.count(F.lit(1)).alias("rows_added"))
    w = Window.orderBy("created_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("total_rows", F.sum("rows_added").over(w).cast("long"))


EXPECTED_KEYS = sorted(k for k, _ in INPUT_KEYS)


def json_problems(examples: DataFrame) -> DataFrame:
    """Each example with ``problem``: the first failed check, or NULL."""
    accept_repeated_keys(examples.sparkSession)
    v = F.try_parse_json(F.col("input_data"))
    canon = canonical_json(F.col("input_data"))
    is_object = canon.startswith("{")
    keys = F.array_sort(F.json_object_keys(canon))
    expected = F.array(*[F.lit(k) for k in EXPECTED_KEYS])
    grade_type = F.schema_of_variant(F.try_variant_get(v, f"$['{GRADE_KEY}']", "variant"))
    grade = F.try_variant_get(v, f"$['{GRADE_KEY}']", "string")
    grade_ok = (grade_type == F.lit("STRING")) & grade.isin(rules.ALLOWED_GRADES)
    problem = (F.when(canon.isNull(), F.lit("not_json"))
               .when(~is_object, F.lit("not_object"))
               .when(~(keys == expected), F.lit("wrong_keys"))
               .when(~F.coalesce(grade_ok, F.lit(False)), F.lit("bad_grade"))
               .when(F.col("output_text").isNull() | (F.col("output_text") == F.lit("")),
                     F.lit("empty_output")))
    return examples.withColumn("problem", problem)


def dataset_json_check(examples: DataFrame) -> DataFrame:
    """Examples failing a check, with the first failing check."""
    return json_problems(examples).where(F.col("problem").isNotNull()).select("id", "problem")


def export_lines(examples: DataFrame) -> DataFrame:
    """Each example as a JSON line {id, input (parsed), output}."""
    accept_repeated_keys(examples.sparkSession)
    obj = F.struct(F.col("id"), F.try_parse_json(F.col("input_data")).alias("input"),
                   F.col("output_text").alias("output"))
    return examples.select("id", F.to_json(obj, {"ignoreNullFields": "false"}).alias("line"))


def approx_distinct_examples(examples: DataFrame, rsd: float = 0.008) -> DataFrame:
    """Estimated number of distinct (input, output) text pairs, exact rows.

    HyperLogLog++ keeps a fixed-size sketch per partition.  ``rsd`` 0.008
    selects 2^15 registers, a standard error of about 0.57%, so a 2% error
    is about 3.5 standard errors away; smaller values buy little accuracy
    for a much larger sketch.
    """
    pair = F.struct(F.col("input_data"), F.col("output_text"))
    return examples.agg(F.approx_count_distinct(pair, rsd).cast("double").alias("distinct_estimate"),
                        F.count(F.lit(1)).alias("rows"))


def new_examples(current: DataFrame, accumulated: DataFrame) -> DataFrame:
    """Current examples whose (input, output) the accumulated set lacks.

    The accumulated side is reduced to distinct pairs before the shuffle,
    so its many repeated copies never cross the network.
    """
    accept_repeated_keys(current.sparkSession)
    held = accumulated.select(json_identity(F.col("input_data")).alias(IDENTITY),
                              F.col("output_text").alias("_out")).distinct()
    cur = current.withColumn(IDENTITY, json_identity(F.col("input_data")))
    cond = (cur[IDENTITY].eqNullSafe(held[IDENTITY])) & (cur["output_text"].eqNullSafe(held["_out"]))
    return cur.join(held, cond, "left_anti").select("input_data", "output_text")


def dataset_run_changes(examples: DataFrame) -> DataFrame:
    """Per dataset run (rows sharing a creation time): distinct examples in
    the run, and how many of them are new or gone against the previous run.

    Examples are reduced to distinct (run, digest of input and output) first.
    The runs of an example follow each other in a window, so that only the run
    list, one row per run, is joined: long texts that compress well would else
    pass for a small table and be sent through the driver.
    """
    identity = F.coalesce(json_identity(F.col("input_data")), F.lit("n"))
    output = F.coalesce(F.concat(F.lit("o"), F.col("output_text")), F.lit("n"))
    # The length tells where the input ends.
    digest = F.unhex(F.sha2(F.concat(F.length(identity).cast("string"), F.lit(":"), identity, output), 256))
    pairs = examples.where(F.col("created_at").isNotNull()) \
        .select(F.col("created_at").alias("run_at"), digest.alias("example")).distinct()
    # One row per run: windows over the run list only.
    in_order = Window.orderBy("run_at")
    runs = examples.where(F.col("created_at").isNotNull()).select(F.col("created_at").alias("run_at")).distinct() \
        .select("run_at", F.lag("run_at").over(in_order).alias("prev_at"), F.lead("run_at").over(in_order).alias("next_at"))
    of_example = Window.partitionBy("example").orderBy("run_at")
    held = pairs.join(runs, "run_at").select(
        "run_at", "prev_at", "next_at", F.lag("run_at").over(of_example).alias("before"), F.lead("run_at").over(of_example).alias("after"))
    held_before = F.coalesce(F.col("before") == F.col("prev_at"), F.lit(False))
    held_after = F.coalesce(F.col("after") == F.col("next_at"), F.lit(False))
    return held.groupBy("run_at").agg(
        F.count(F.lit(1)).alias("examples"), F.count_if(~held_before).alias("added"), F.count_if(~held_after).alias("gone")) \
        .select("run_at", "examples", "added", F.lag("gone", 1, 0).over(in_order).alias("lost"))
