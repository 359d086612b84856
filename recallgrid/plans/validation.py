"""The data-quality run: checks over the stored tables as one findings table.

Findings only warn; the run records success unless a check cannot be
computed at all.  ``strict=True`` raises when a warning is found.
"""

from __future__ import annotations

import datetime as dt
import traceback
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..operators import quality
from ..operators.skew import SkewConfig
from ..session import checkpoint_root
from .etl import (ANALYSIS, DATASET, SOURCE_TABLES, _dataset_table, ensure_tables, record_run,
                  run_time, time_literal)

REPORT = "validation_report"
FINDING_COLUMNS = ["check", "subject", "metric", "value", "severity"]


def _long(c):
    return F.col(c).cast("long")


def findings(tables: dict[str, DataFrame], analysis: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """All findings (check, subject, metric, value, severity) of one run.

    With ``versions``, distinct values of columns that all tables have, each version of the tables
    is checked on its own, also one without rows, and the findings start with these columns.
    """
    checkpoint_root(analysis.sparkSession)
    by = versions.columns if versions is not None else []
    every = lambda rows: versions.join(rows, by, "left") if versions is not None else rows
    parts = []
    for name, df in tables.items():
        parts.append(every(df.groupBy(*by).agg(F.count(F.lit(1)).alias("value"))).select(
            *by, F.lit("row_count").alias("check"), F.lit(name).alias("subject"),
            F.lit("rows").alias("metric"), F.coalesce(_long("value"), F.lit(0)).alias("value"),
            F.lit("info").alias("severity")))
    # One pass over the analysis gives a small (type, grade) summary from
    # which the type, NULL, grade and invalid-grade findings are derived;
    # it is checkpointed so those four findings do not rescan the table.
    bad_grade = F.coalesce(~F.col("risk_grade").isin(rules.ALLOWED_GRADES), F.lit(False))
    summary = analysis.groupBy(*by, "product_type", "risk_grade").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("is_hazard").cast("long")).alias("hazards"),
        *[F.sum(F.col(c).isNull().cast("long")).alias(name)
          for name, c in quality.ANALYSIS_NULL_COLUMNS.items()],
        F.sum(bad_grade.cast("long")).alias("invalid")).checkpoint()
    by_type = summary.groupBy(*by, "product_type").agg(
        F.sum("rows").alias("total_count"), F.sum("hazards").alias("hazard_count")).select(
        *by, F.col("product_type").alias("subject"),
        F.expr("stack(2, 'total_count', total_count, 'hazard_count', hazard_count) AS (metric, value)"))
    parts.append(by_type.select(*by, F.lit("hazard_by_type").alias("check"), "subject", "metric",
                                _long("value").alias("value"), F.lit("info").alias("severity")))
    dups = quality.duplicate_keys(analysis, keys=(*by, "doc_no", "doc_cycl"))
    subject = F.concat(F.coalesce(F.col("doc_no"), F.lit("NULL")), F.lit("/"),
                       F.coalesce(F.col("doc_cycl").cast("string"), F.lit("NULL")))
    parts.append(dups.select(*by, F.lit("duplicate_keys").alias("check"), subject.alias("subject"),
                             F.lit("dup_count").alias("metric"), _long("dup_count").alias("value"),
                             F.lit("warn").alias("severity")))
    names = list(quality.ANALYSIS_NULL_COLUMNS)
    # On an empty table the total is 0 and the NULL counts are NULL.
    nulls = every(summary.groupBy(*by).agg(F.sum("rows").alias("total_rows"), *[F.sum(n).alias(n) for n in names])) \
        .withColumn("total_rows", F.coalesce("total_rows", F.lit(0)))
    cols = ["total_rows"] + names
    stacked = nulls.select(*by, F.expr(
        "stack(4, " + ", ".join(f"'{c}', {c}" for c in cols) + ") AS (metric, value)"))
    parts.append(stacked.select(*by, F.lit("null_values").alias("check"), F.lit(ANALYSIS).alias("subject"),
                                "metric", _long("value").alias("value"), F.lit("info").alias("severity")))
    grades = summary.groupBy(*by, "risk_grade").agg(F.sum("rows").alias("row_count"))
    parts.append(grades.select(*by, F.lit("grade_distribution").alias("check"), F.col("risk_grade").alias("subject"),
                               F.lit("row_count").alias("metric"), _long("row_count").alias("value"),
                               F.lit("info").alias("severity")))
    invalid = every(summary.groupBy(*by).agg(F.sum("invalid").alias("invalid_count"))) \
        .withColumn("invalid_count", F.coalesce("invalid_count", F.lit(0)))
    parts.append(invalid.select(
        *by, F.lit("invalid_grades").alias("check"), F.lit(ANALYSIS).alias("subject"),
        F.lit("invalid_count").alias("metric"), _long("invalid_count").alias("value"),
        F.when(F.col("invalid_count") > 0, F.lit("warn")).otherwise(F.lit("info")).alias("severity")))
    return reduce(DataFrame.unionByName, parts).select(*by, *FINDING_COLUMNS)


def run_validation(store, at: dt.datetime | None = None, strict: bool = False,
                   cfg: SkewConfig | None = None) -> DataFrame:
    """Check the stored tables, write the findings, record the run."""
    at = run_time(at)
    report_id = uuid.uuid4().hex  # two runs may share a time
    try:
        ensure_tables(store, cfg)
        analysis = store.read(ANALYSIS)
        tables = {name: store.read(name) for name in SOURCE_TABLES}
        tables[ANALYSIS] = analysis
        tables[DATASET] = _dataset_table(store)
        report = findings(tables, analysis).withColumn("checked_at", time_literal(at)) \
            .withColumn("report_id", F.lit(report_id))
        store.write(report, REPORT, mode="append")
        out = store.read(REPORT, report.schema).where(F.col("report_id") == report_id) \
            .select(*FINDING_COLUMNS)
        if strict and out.where(F.col("severity") == F.lit("warn")).limit(1).count():
            raise ValueError("validation found warnings")
    except Exception as exc:
        message = "".join(traceback.format_exception_only(type(exc), exc)).strip()
        record_run(store, rules.VALIDATION_PROCESS, rules.STATUS_FAILURE, message, at)
        raise
    record_run(store, rules.VALIDATION_PROCESS, rules.STATUS_SUCCESS, None, at)
    return out
