"""Data-quality checks over an analysis table.

Every check accepts any table with the analysis columns (a freshly built
one, or a stored one that others may have edited).  With ``weight`` set, each
row counts as that many analysis rows: this is how the checks run directly
on weighted notice rows without building the join fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.folding import fold_key


def _w(weight: str | None) -> Column:
    return F.col(weight) if weight else F.lit(1).cast("long")


def _rows(weight: str | None) -> Column:
    return F.sum(_w(weight)).cast("long") if weight else F.count(F.lit(1))


def hazard_by_type(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Per product type: rows and hazardous rows, most hazardous first."""
    out = df.groupBy("product_type").agg(
        _rows(weight).alias("total_count"),
        F.sum(F.col("is_hazard").cast("long") * _w(weight)).cast("long").alias("hazard_count"))
    return out.orderBy(F.col("hazard_count").desc(), F.col("product_type").asc_nulls_last())


def hazard_by_type_folded(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Like ``hazard_by_type`` with product types grouped under folding; each
    group is named by its code-point-least spelling.

    Rows are first counted per exact spelling, so folding runs once per
    distinct spelling rather than once per row.
    """
    exact = df.groupBy("product_type").agg(
        _rows(weight).alias("_total"),
        F.sum(F.col("is_hazard").cast("long") * _w(weight)).cast("long").alias("_hazard"))
    out = exact.withColumn("_fk", fold_key("product_type")).groupBy("_fk").agg(
        F.min("product_type").alias("product_type"),
        F.sum("_total").cast("long").alias("total_count"),
        F.sum("_hazard").cast("long").alias("hazard_count"))
    return out.drop("_fk").orderBy(F.col("hazard_count").desc(),
                                   F.col("product_type").asc_nulls_last())


def duplicate_keys(df: DataFrame, weight: str | None = None,
                   keys: tuple[str, ...] = ("doc_no", "doc_cycl")) -> DataFrame:
    """Keys occurring in more than one row, with their row counts."""
    return df.groupBy(*keys).agg(_rows(weight).alias("dup_count")) \
        .where(F.col("dup_count") > 1)


def null_profile(df: DataFrame, columns: dict[str, str], weight: str | None = None,
                 total_name: str = "total_rows") -> DataFrame:
    """One row: total rows and, per output name, rows whose column is NULL.

    On an empty input the total is 0 and the NULL counts are NULL.
    """
    aggs = [F.coalesce(_rows(weight), F.lit(0)).cast("long").alias(total_name)]
    for out_name, col in columns.items():
        aggs.append(F.sum(F.when(F.col(col).isNull(), _w(weight)).otherwise(F.lit(0)))
                    .cast("long").alias(out_name))
    return df.agg(*aggs)


ANALYSIS_NULL_COLUMNS = {
    "null_product_name": "product_name",
    "null_country": "country",
    "null_product_type": "product_type",
}


def grade_distribution(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Rows per risk grade present."""
    return df.groupBy("risk_grade").agg(_rows(weight).alias("row_count"))


def outside_domain(df: DataFrame, column: str, allowed: list[str]) -> DataFrame:
    """Rows whose value is non-NULL and not exactly one of ``allowed``."""
    return df.where(~F.col(column).isin(allowed))


def invalid_grade_count(df: DataFrame, weight: str | None = None) -> DataFrame:
    """One row: rows whose grade is non-NULL and not an allowed grade."""
    bad = F.coalesce(~F.col("risk_grade").isin(rules.ALLOWED_GRADES), F.lit(False))
    return df.agg(F.coalesce(F.sum(F.when(bad, _w(weight)).otherwise(F.lit(0))), F.lit(0))
                  .cast("long").alias("invalid_count"))


def grade_by_type(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Cross-tab of rows by product type and grade, zeros where absent."""
    aggs = [F.sum(F.when(F.col("risk_grade") == F.lit(g), _w(weight)).otherwise(F.lit(0)))
            .cast("long").alias(label) for g, label in rules.GRADE_LABELS]
    return df.groupBy("product_type").agg(*aggs, _rows(weight).alias("total"))


def hazard_by_country(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Per country: rows, hazardous rows and their share."""
    out = df.groupBy("country").agg(
        _rows(weight).alias("total_count"),
        F.sum(F.col("is_hazard").cast("long") * _w(weight)).cast("long").alias("hazard_count"))
    return out.withColumn("hazard_share",
                          F.col("hazard_count").cast("double") / F.col("total_count").cast("double"))


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    """One row: the table's name and row count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")) \
        .select(F.lit(table_name).alias("table_name"), "row_count")
