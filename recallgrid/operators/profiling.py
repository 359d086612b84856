"""Profiles of the raw source tables: repeats, conflicts, long values,
dropped rows, invalid codes and spelling variants."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.folding import fold_key
from ..sources.tables import RecallSources
from .analysis import required_fields_present

KEYS = schemas.KEYS


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (NULL equal to NULL) and repeats."""
    parts = []
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_row.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(name).alias("table_name"), "total_rows", "distinct_rows"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))


def notice_key_conflicts(notice: DataFrame) -> DataFrame:
    """Notice keys published with two or more distinct rows."""
    versions = notice.where(F.col("doc_no").isNotNull()) \
        .groupBy(*notice.columns).agg(F.count(F.lit(1)).alias("_n"))
    return versions.groupBy(*KEYS).agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("versions")).where(F.col("versions") >= 2)


def overlong_values(tables: dict[str, DataFrame], limit: int = 255) -> DataFrame:
    """(table, column) pairs holding text longer than ``limit`` code points.

    One pass per table computes both aggregates of every text column; the
    single result row is then unpivoted.
    """
    parts = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not cols:
            continue
        aggs = []
        for i, c in enumerate(cols):
            length = F.length(F.col(c))
            aggs.append(F.struct(
                F.lit(c).alias("column_name"),
                F.coalesce(F.sum((length > limit).cast("long")), F.lit(0)).alias("over_limit"),
                F.max(length).cast("int").alias("max_length")).alias(f"_c{i}"))
        one = df.agg(*aggs)
        rows = one.select(F.explode(F.array(*[F.col(f"_c{i}") for i in range(len(cols))])).alias("r"))
        parts.append(rows.select(F.lit(name).alias("table_name"), "r.column_name",
                                 "r.over_limit", "r.max_length"))
    out = reduce(DataFrame.unionByName, parts)
    return out.where(F.col("over_limit") > 0)


def dropped_rows(src: RecallSources) -> DataFrame:
    """Inspection and company rows that reach no analysis row, by reason.

    Each side is first reduced to row counts per key, so the hot keys are
    aggregated map-side; the notice side is reduced to one flag per key.
    """
    any_kept = required_fields_present(src.notice).select(*KEYS).withColumn("_kept", F.lit(True))
    notice_keys = src.notice.select(*KEYS).withColumn("_kept", F.lit(False)).unionByName(any_kept) \
        .where(F.col("doc_no").isNotNull() & F.col("doc_cycl").isNotNull()) \
        .groupBy(*KEYS).agg(F.max("_kept").alias("_kept"))
    parts = []
    for name, df in (("inspection", src.inspection), ("company", src.company)):
        counts = df.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_n"))
        joined = counts.join(notice_keys, KEYS, "left")
        reason = (F.when(F.col("doc_no").isNull() | F.col("doc_cycl").isNull(), F.lit("null_key"))
                  .when(F.col("_kept").isNull(), F.lit("no_notice"))
                  .when(~F.col("_kept"), F.lit("notice_filtered")))
        parts.append(joined.select(F.lit(name).alias("table_name"), reason.alias("reason"), "_n")
                     .where(F.col("reason").isNotNull()))
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "reason") \
        .agg(F.sum("_n").cast("long").alias("row_count"))


def invalid_recall_codes(notice: DataFrame, allowed=("1", "2", "3")) -> DataFrame:
    """Non-NULL recall codes outside the allowed set, with row counts."""
    return notice.where(F.col("rtrvl_rsn_cd").isNotNull() & ~F.col("rtrvl_rsn_cd").isin(list(allowed))) \
        .groupBy(F.col("rtrvl_rsn_cd").alias("recall_code")).agg(F.count(F.lit(1)).alias("row_count"))


def fold_groups(columns: dict[str, DataFrame]) -> DataFrame:
    """Values written in several spellings equal under folding.

    ``columns`` maps 'table.column' to a one-column DataFrame of values.
    Values are counted first, so folding runs once per distinct spelling.
    """
    parts = []
    for name, df in columns.items():
        col = df.columns[0]
        parts.append(df.where(F.col(col).isNotNull())
                     .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("_n"))
                     .withColumn("column_name", F.lit(name)))
    spellings = reduce(DataFrame.unionByName, parts).withColumn("_fk", fold_key("value"))
    return spellings.groupBy("column_name", "_fk").agg(
        F.min("value").alias("representative"),
        F.array_sort(F.collect_list("value")).alias("spellings"),
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2) \
        .select("column_name", "representative", "spellings", "rows")
