"""Training examples: distinct analysis candidates turned into JSON input and
a rule-based recall-reason sentence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import rules
from ..functions.folding import fold_key
from ..functions.jsontext import input_json
from ..sources.tables import RecallSources
from .analysis import project_notice, required_fields_present
from .skew import SkewConfig, fanout_stats, fanout_join

KEYS = schemas.KEYS
CANDIDATES = schemas.CANDIDATE_COLUMNS


def _not_null(*cols: str):
    cond = None
    for c in cols:
        e = F.col(c).isNotNull()
        cond = e if cond is None else cond & e
    return cond


def dataset_candidates(src: RecallSources, cfg: SkewConfig | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Distinct combinations of the ten candidate fields over the analysis
    rows with non-NULL inspection result, product name and country; for each
    value of the columns ``by``, if the sources have any, on its own.

    Only fields that reach the result are carried into the join, and each
    input is reduced to its distinct rows first: a company contributes only
    its type and an inspection only its item and result, so duplicates
    vanish before they are shuffled and multiplied.  Requiring a result makes
    the inspection pairing an inner join.
    """
    cfg = cfg or SkewConfig()
    keys = [*KEYS, *by]
    notice = project_notice(required_fields_present(src.notice).where(_not_null(*KEYS)), by) \
        .select(*keys, "product_name", "country", "recall_action", "risk_grade",
                "product_type", "manufactured_on", "shelf_life").distinct()
    insp = src.inspection.where(_not_null(*KEYS, "icpt_insp_rslt_cn")).select(
        *keys, F.col("icpt_insp_artcl_cn").alias("inspection_item"),
        F.col("icpt_insp_rslt_cn").alias("inspection_result")).distinct()
    comp = src.company.where(_not_null(*KEYS)).select(
        *keys, F.col("bzenty_type_nm").alias("company_type")).distinct()
    # Hot keys are judged on raw per-key counts (a column-pruned scan of the
    # key columns), an upper bound of the distinct counts, so the distinct
    # inputs are computed only once, inside the join plan.
    stats = fanout_stats(required_fields_present(src.notice), src.inspection, src.company, keys)
    joined = fanout_join(notice, insp, comp, keys, cfg, inspection_how="inner", stats=stats)
    return joined.select(*by, *CANDIDATES).distinct()


def dataset_candidates_from_analysis(analysis: DataFrame) -> DataFrame:
    """The same candidates, taken from a stored analysis table."""
    return analysis.where(_not_null("inspection_result", "product_name", "country")) \
        .select(*CANDIDATES).distinct()


def training_examples(candidates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One example (input JSON, output sentence) per candidate row, after the columns ``by``."""
    item, result = F.col("inspection_item"), F.col("inspection_result")
    return candidates.select(
        *by, input_json().alias("input_data"),
        rules.recall_reason(item, result, F.col("recall_action")).alias("output_text"))


def reason_rule_counts(candidates: DataFrame) -> DataFrame:
    """Examples produced by each of the seven reason rules (zeros kept)."""
    spark = candidates.sparkSession
    counts = candidates.groupBy(
        rules.reason_rule(F.col("inspection_item"), F.col("inspection_result")).alias("rule_no")
    ).agg(F.count(F.lit(1)).alias("examples"))
    names = spark.createDataFrame(rules.REASON_RULE_NAMES, "rule_no int, rule_name string")
    # The rule list is a fixed seven-row table.
    return F.broadcast(names).join(counts, "rule_no", "left") \
        .select("rule_no", "rule_name", F.coalesce("examples", F.lit(0)).cast("long").alias("examples"))


def dataset_candidates_folded(candidates: DataFrame) -> DataFrame:
    """Candidates grouped under folded equality of all ten fields; each field
    shows the code-point-least spelling of its group."""
    keyed = candidates.select(*CANDIDATES, *[fold_key(c).alias(f"_f{i}") for i, c in enumerate(CANDIDATES)])
    return keyed.groupBy(*[f"_f{i}" for i in range(len(CANDIDATES))]) \
        .agg(*[F.min(c).alias(c) for c in CANDIDATES]).select(*CANDIDATES)
