"""The risk analysis: notices joined with inspections and companies, graded.

A notice row with ``i`` matching inspections and ``c`` matching companies
yields ``max(i,1) * max(c,1)`` analysis rows.  Aggregates that only need
notice fields are computed from notice rows weighted by that number, which
gives the same totals as aggregating the joined rows without building the
fan-out at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import rules
from ..functions.folding import with_fold_key
from ..session import stored
from ..sources.tables import RecallSources
from .skew import SkewConfig, fanout_join, fanout_stats, key_counts

KEYS = schemas.KEYS
WEIGHT = "_rows"


def required_fields_present(notice: DataFrame) -> DataFrame:
    """Notice rows whose product name, type and country are all non-NULL
    (empty strings pass)."""
    return notice.where(F.col("prdct_nm").isNotNull() & F.col("prdct_type_nm").isNotNull()
                        & F.col("plor_nm").isNotNull())


def project_notice(notice: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Notice columns renamed to analysis names, with flag and grade, after the columns ``by``."""
    cols = [*by, *(F.col(a).alias(b) for a, b in schemas.NOTICE_TO_ANALYSIS)]
    return notice.select(*cols).withColumn("is_hazard", rules.hazard_flag(F.col("recall_code"))) \
        .withColumn("risk_grade", rules.risk_grade(F.col("recall_code")))


def project_inspection(inspection: DataFrame, keys: list[str]) -> DataFrame:
    """Join keys and the inspection fields under analysis names."""
    return inspection.select(*keys, *[F.col(a).alias(b) for a, b in schemas.INSPECTION_TO_ANALYSIS])


def project_company(company: DataFrame, keys: list[str]) -> DataFrame:
    """Join keys and the company fields under analysis names."""
    return company.select(*keys, *[F.col(a).alias(b) for a, b in schemas.COMPANY_TO_ANALYSIS])


def risk_analysis(src: RecallSources, cfg: SkewConfig | None = None, by: Sequence[str] = ()) -> DataFrame:
    """The 23-column risk analysis table (exact key comparison) of sources read from files.

    With ``by``, columns that all three sources have, the rows of each value are analysed on
    their own, and the result starts with these columns.
    """
    cfg = cfg or SkewConfig()
    keys = [*KEYS, *by]
    notice = project_notice(required_fields_present(src.notice), by)
    joined = fanout_join(notice, project_inspection(src.inspection, keys),
                         project_company(src.company, keys), keys, cfg, stored_rows=True)
    return joined.select(*by, *schemas.ANALYSIS_COLUMNS)


FOLD_DOC = "_doc_fold"


def risk_analysis_folded(src: RecallSources, cfg: SkewConfig | None = None) -> DataFrame:
    """Risk analysis whose ``doc_no`` pairing uses folded equality.

    Each side keeps its original text; only the join key is folded, once, and stored with it.
    """
    cfg = cfg or SkewConfig()
    keys = [FOLD_DOC, "doc_cycl"]
    notice = with_fold_key(project_notice(required_fields_present(src.notice)), "doc_no", FOLD_DOC)
    insp = project_inspection(with_fold_key(src.inspection, "doc_no", FOLD_DOC), keys)
    comp = project_company(with_fold_key(src.company, "doc_no", FOLD_DOC), keys)
    notice, insp, comp = (stored(rows, "folded") for rows in (notice, insp, comp))
    joined = fanout_join(notice, insp, comp, keys, cfg, stored_rows=True)
    return joined.select(*schemas.ANALYSIS_COLUMNS)


def duplicate_keys_folded(src: RecallSources) -> DataFrame:
    """Notice keys with more than one row in the folded analysis, spellings equal under folding as one.

    Rows are counted per key before any join, so the analysis itself isn't built.  The least
    spelling of doc_no stands for its group.
    """
    keys = [FOLD_DOC, "doc_cycl"]
    folded = lambda rows: with_fold_key(rows.select("doc_no", "doc_cycl"), "doc_no", FOLD_DOC)
    notices = folded(required_fields_present(src.notice)).groupBy(*keys).agg(
        F.min("doc_no").alias("doc_no"), F.count(F.lit(1)).alias("_n"))
    joined = notices.join(key_counts(folded(src.inspection), keys, "_i"), keys, "left") \
        .join(key_counts(folded(src.company), keys, "_c"), keys, "left")
    rows = F.col("_n") * F.coalesce("_i", F.lit(1)) * F.coalesce("_c", F.lit(1))
    return joined.select("doc_no", "doc_cycl", rows.cast("long").alias("dup_count")).where("dup_count > 1")


def notice_fanout(src: RecallSources) -> DataFrame:
    """Per kept notice key: notice, inspection, company and analysis rows."""
    kept = required_fields_present(src.notice)
    return fanout_stats(kept, src.inspection, src.company, KEYS) \
        .select(*KEYS, "notice_rows", "inspections", "companies", "analysis_rows")


def fanout_quantiles(src: RecallSources, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of analysis rows per key, exact maximum.

    ``percentile_approx`` keeps a bounded sketch per partition, so the
    distribution never has to be gathered in one place.
    """
    fan = notice_fanout(src)
    return fan.agg(
        F.count(F.lit(1)).alias("keys"),
        F.percentile_approx("analysis_rows", 0.5, accuracy).cast("long").alias("p50"),
        F.percentile_approx("analysis_rows", 0.9, accuracy).cast("long").alias("p90"),
        F.percentile_approx("analysis_rows", 0.99, accuracy).cast("long").alias("p99"),
        F.max("analysis_rows").cast("long").alias("max_rows"),
    )


def weighted_notices(src: RecallSources) -> DataFrame:
    """Kept notice rows (analysis columns, flag, grade) with ``_rows``, the
    number of analysis rows each one produces.

    Only per-key counts of inspections and companies are joined, so the
    join inputs are one row per key; a notice key repeated very often is
    split by adaptive skew handling on the preserved (notice) side.
    """
    notice = project_notice(required_fields_present(src.notice))
    i = key_counts(src.inspection, KEYS, "_i")
    c = key_counts(src.company, KEYS, "_c")
    weighted = notice.join(i, KEYS, "left").join(c, KEYS, "left")
    weight = (F.greatest(F.coalesce(F.col("_i"), F.lit(0)), F.lit(1))
              * F.greatest(F.coalesce(F.col("_c"), F.lit(0)), F.lit(1)))
    return weighted.withColumn(WEIGHT, weight.cast("long")).drop("_i", "_c")


def analysis_row_count(src: RecallSources) -> DataFrame:
    """One row: the number of analysis rows."""
    return weighted_notices(src).agg(F.coalesce(F.sum(WEIGHT), F.lit(0)).cast("long").alias("row_count"))


def notice_grades(notice: DataFrame) -> DataFrame:
    """Flag and grade of every distinct (doc_no, doc_cycl, recall code)."""
    return notice.select("doc_no", "doc_cycl", F.col("rtrvl_rsn_cd").alias("recall_code")) \
        .distinct() \
        .withColumn("is_hazard", rules.hazard_flag(F.col("recall_code"))) \
        .withColumn("risk_grade", rules.risk_grade(F.col("recall_code")))
