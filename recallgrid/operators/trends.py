"""Recall activity over time and the readability of notice dates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import date_format_of, parse_notice_date
from ..sources.tables import RecallSources
from .analysis import WEIGHT, weighted_notices

NOTICE_DATE_COLUMNS = ["mnftr_ymd", "rpt_ymd", "ntfctn_dt", "cmd_bgng_dd_cn"]


def date_format_profile(notice: DataFrame, columns=NOTICE_DATE_COLUMNS) -> DataFrame:
    """Rows per (date column, recognised format), to guide date cleaning."""
    parts = [notice.select(F.lit(c).alias("column_name"), date_format_of(F.col(c)).alias("date_format"))
             for c in columns]
    return reduce(DataFrame.unionByName, parts).groupBy("column_name", "date_format") \
        .agg(F.count(F.lit(1)).alias("row_count"))


def monthly_recall_trend(src: RecallSources) -> DataFrame:
    """Per report month: kept notice rows, analysis rows, hazardous and
    danger-graded analysis rows.  Notices with unreadable report dates fall
    in a NULL month."""
    w = weighted_notices(src).withColumn(
        "report_month", F.trunc(parse_notice_date(F.col("reported_on")), "month"))
    rows = F.col(WEIGHT)
    return w.groupBy("report_month").agg(
        F.count(F.lit(1)).alias("notices"),
        F.sum(rows).cast("long").alias("analysis_rows"),
        F.sum(rows * F.col("is_hazard")).cast("long").alias("hazard_rows"),
        F.sum(F.when(F.col("risk_grade") == F.lit("위험"), rows).otherwise(F.lit(0))).cast("long")
        .alias("danger_rows"))


def recall_start_lag(notice: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per product type: days from report to recall start over notices whose
    two dates are readable (count, mean, approximate median, maximum)."""
    lag = F.datediff(parse_notice_date(F.col("cmd_bgng_dd_cn")), parse_notice_date(F.col("rpt_ymd")))
    dated = notice.select(F.col("prdct_type_nm").alias("product_type"), lag.alias("lag_days")) \
        .where(F.col("lag_days").isNotNull())
    return dated.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("notices"),
        F.avg("lag_days").alias("mean_days"),
        F.percentile_approx("lag_days", 0.5, accuracy).alias("median_days"),
        F.max("lag_days").alias("max_days"))


# Grades from most to least severe.
SEVERITY = ["위험", "주의", "관심", "정상"]


def grade_transitions(notice: DataFrame) -> DataFrame:
    """How the risk grade moves between consecutive cycles of one notice.

    Each (doc_no, doc_cycl) takes its most severe grade over its rows; each
    pair of consecutive cycles of a notice number is one transition
    (from_grade, to_grade).  The window is partitioned by notice number,
    which holds only a few cycles, so no partition grows with the data.
    """
    rank = F.array_position(F.array(*[F.lit(g) for g in SEVERITY]),
                            rules.risk_grade(F.col("rtrvl_rsn_cd")))
    per_cycle = notice.where(F.col("doc_no").isNotNull() & F.col("doc_cycl").isNotNull()) \
        .groupBy("doc_no", "doc_cycl").agg(F.min(rank).alias("_rank"))
    w = Window.partitionBy("doc_no").orderBy("doc_cycl")
    pairs = per_cycle.withColumn("_prev", F.lag("_rank").over(w)).where(F.col("_prev").isNotNull())
    grade = F.array(*[F.lit(g) for g in SEVERITY])
    return pairs.groupBy(F.element_at(grade, F.col("_prev").cast("int")).alias("from_grade"),
                         F.element_at(grade, F.col("_rank").cast("int")).alias("to_grade")) \
        .agg(F.count(F.lit(1)).alias("pairs"))
