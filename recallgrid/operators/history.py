"""Queries over the run history: newest runs, status classes, freshness,
daily summaries and failure reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules

# Total newest-first order of run records: time, then id; unknown times last.
def newest_first():
    return [F.col("created_at").desc_nulls_last(), F.col("id").desc_nulls_last()]


def latest_runs(history: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest run records, all columns (a top-k, not a sort)."""
    return history.orderBy(*newest_first()).limit(n)


def status_view(history: DataFrame) -> DataFrame:
    """Every run record with its display class."""
    return history.select("id", "process_name", "status", "created_at",
                          rules.success_class(F.col("status")).alias("status_class"))


def format_time(ts, zone: str = "UTC", pattern: str = "yyyy-MM-dd HH:mm:ss"):
    """Render a wall-clock UTC timestamp in ``zone`` with ``pattern``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    shown = F.convert_timezone(F.lit("UTC"), F.lit(zone), col.cast("timestamp_ntz"))
    return F.date_format(shown, pattern)


def dashboard_status(history: DataFrame, zone: str = "UTC", n: int = 10) -> DataFrame:
    """Status panel: newest runs with display time and class."""
    return latest_runs(history, n).select(
        "id", "process_name", "status",
        format_time("created_at", zone).alias("shown_at"),
        rules.success_class(F.col("status")).alias("status_class"))


def runs_as_json(history: DataFrame, n: int = 10) -> DataFrame:
    """The newest runs as JSON objects, NULL fields kept as null."""
    latest = latest_runs(history, n)
    obj = F.struct(
        F.col("id"), F.col("process_name"), F.col("status"), F.col("error_message"),
        F.date_format(F.col("created_at").cast("timestamp_ntz"),
                      "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("created_at"))
    return latest.select("id", F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"))


def _is_success(status):
    return F.coalesce(status.isin(rules.SUCCESS_STATUSES), F.lit(False))


def _is_failure(status):
    return F.coalesce(status.isin(rules.FAILURE_STATUSES), F.lit(False))


def run_daily_summary(history: DataFrame) -> DataFrame:
    """Per day and process: runs, successes and failures."""
    status = F.col("status")
    return history.where(F.col("created_at").isNotNull()) \
        .groupBy(F.to_date("created_at").alias("run_date"), "process_name").agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum(_is_success(status).cast("long")).alias("successes"),
            F.sum(_is_failure(status).cast("long")).alias("failures"))


def last_run_per_process(history: DataFrame) -> DataFrame:
    """Per process: last run, last success, last failure and latest status.

    The latest status is taken with ``max_by`` over a (time, id) order key,
    so each process is reduced by a partial aggregate, not a sort.
    """
    status = F.col("status")
    ts = F.col("created_at")
    # NULL times rank lowest: order by (has time, time, id).
    order_key = F.struct(ts.isNotNull().alias("t"), ts.alias("ts"), F.col("id").alias("id"))
    return history.groupBy("process_name").agg(
        F.max(ts).alias("last_run_at"),
        F.max(F.when(_is_success(status), ts)).alias("last_success_at"),
        F.max(F.when(_is_failure(status), ts)).alias("last_failure_at"),
        F.max_by(status, order_key).alias("last_status"))


def first_line(text):
    """Text before the first line feed, without a carriage return right
    before that line feed; text without a line feed is kept whole."""
    line = F.regexp_replace(F.substring_index(text, "\n", 1), r"\r\z", "")
    return F.when(F.instr(text, "\n") > 0, line).otherwise(text)


def failure_reasons(history: DataFrame) -> DataFrame:
    """Failed runs grouped by process and first line of the message."""
    return history.where(_is_failure(F.col("status"))) \
        .groupBy("process_name", first_line(F.col("error_message")).alias("reason")).agg(
            F.count(F.lit(1)).alias("failures"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"))


def run_outages(history: DataFrame) -> DataFrame:
    """Each unbroken series of failed runs of a process: when it began, when a run succeeded
    again, and the distinct reasons.  Runs are ordered by time, then id; those without a time
    or with another status are left out."""
    good, bad = _is_success(F.col("status")), _is_failure(F.col("status"))
    order = Window.partitionBy("process_name").orderBy("created_at", "id")
    # Failures after the same number of successes belong together.
    runs = history.where((good | bad) & F.col("created_at").isNotNull()) \
        .select("id", "process_name", "created_at", good.alias("good"), first_line(F.col("error_message")).alias("reason")) \
        .withColumn("successes", F.count_if("good").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    # A series ends with the success that the next number starts with.
    series = F.col("successes") - F.col("good").cast("long")
    failed = lambda c: F.when(~F.col("good"), c)
    ends = runs.groupBy("process_name", series.alias("series")).agg(
        F.min_by("id", failed(F.struct("created_at", "id"))).alias("first_id"), F.min(failed(F.col("created_at"))).alias("started_at"),
        F.count_if(~F.col("good")).alias("failed_runs"), F.max(F.when(F.col("good"), F.col("created_at"))).alias("recovered_at"),
        F.array_sort(F.collect_set(failed(F.col("reason")))).alias("reasons"))
    return ends.where("failed_runs > 0").select(
        "first_id", "process_name", "started_at", "failed_runs", "recovered_at",
        F.timestamp_diff("SECOND", F.col("started_at"), F.col("recovered_at")).alias("downtime_seconds"), "reasons")


__all__ = ["run_outages", "latest_runs", "status_view", "dashboard_status", "runs_as_json",
           "run_daily_summary", "last_run_per_process", "failure_reasons", "format_time",
           "first_line"]
