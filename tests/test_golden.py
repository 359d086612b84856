"""Hand-worked results on the small golden tables."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from recallgrid.operators import analysis, dataset, quality
from recallgrid.operators.skew import SkewConfig

from .fixtures import EXPECTED_SENTENCES, golden_sources

# Tiny bounds so that every key with more than three rows is split.
SPLIT_ALL = SkewConfig(parts=40)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_analysis_rows_and_fanout(spark):
    src = golden_sources(spark)
    ra = analysis.risk_analysis(src)
    assert ra.count() == 18
    per_key = {(r.doc_no, r.doc_cycl): r["count"] for r in ra.groupBy("doc_no", "doc_cycl").count().collect()}
    assert per_key[("N1", 1)] == 6 and per_key[("N1", 2)] == 1 and per_key[(None, 1)] == 1


def test_salting_gives_same_rows(spark):
    src = golden_sources(spark)
    assert _bag(analysis.risk_analysis(src)) == _bag(analysis.risk_analysis(src, SPLIT_ALL))
    assert _bag(dataset.dataset_candidates(src)) == _bag(dataset.dataset_candidates(src, SPLIT_ALL))


def test_grades_and_hazards(spark):
    src = golden_sources(spark)
    w = analysis.weighted_notices(src)
    by_type = {r.product_type: (r.total_count, r.hazard_count)
               for r in quality.hazard_by_type(w, analysis.WEIGHT).collect()}
    assert by_type == {"식품": (13, 11), "공산품": (5, 5)}
    grades = {r.risk_grade: r.row_count for r in quality.grade_distribution(w, analysis.WEIGHT).collect()}
    assert grades == {"위험": 7, "주의": 4, "관심": 2, "정상": 5}
    dups = {(r.doc_no, r.doc_cycl): r.dup_count for r in quality.duplicate_keys(w, analysis.WEIGHT).collect()}
    assert dups == {("N1", 1): 6, ("N2", 1): 3, ("N3", 1): 2, ("N4", 1): 3, ("N5", 1): 2}
    prof = quality.null_profile(w, quality.ANALYSIS_NULL_COLUMNS, analysis.WEIGHT).first()
    assert tuple(prof) == (18, 0, 0, 0)


def test_weighted_checks_equal_checks_on_rows(spark):
    src = golden_sources(spark)
    rows = analysis.risk_analysis(src)
    w = analysis.weighted_notices(src)
    for check in (quality.hazard_by_type, quality.grade_distribution, quality.duplicate_keys,
                  quality.grade_by_type, quality.hazard_by_country, quality.invalid_grade_count):
        assert _bag(check(rows)) == _bag(check(w, analysis.WEIGHT)), check.__name__


def test_null_profile_on_empty_input(spark):
    src = golden_sources(spark)
    empty = analysis.risk_analysis(src).where(F.lit(False))
    assert tuple(quality.null_profile(empty, quality.ANALYSIS_NULL_COLUMNS).first()) == (0, None, None, None)


def test_training_sentences(spark):
    src = golden_sources(spark)
    cands = dataset.dataset_candidates(src)
    assert cands.count() == 13
    ex = dataset.training_examples(cands).collect()
    assert len(ex) == 13
    assert len({(r.input_data, r.output_text) for r in ex}) == 12
    for r in ex:
        obj = json.loads(r.input_data)
        assert len(obj) == 8
    from pyspark.sql import functions as F
    from recallgrid.functions import rules
    sentences = cands.select("inspection_item", "inspection_result", rules.recall_reason(
        F.col("inspection_item"), F.col("inspection_result"), F.col("recall_action")).alias("o"))
    got = {(r.inspection_item, r.inspection_result): r.o for r in sentences.collect()}
    for key, sentence in EXPECTED_SENTENCES.items():
        assert got[key] == sentence, key


def test_rule_counts_cover_all_rules(spark):
    counts = {r.rule_no: r.examples for r in
              dataset.reason_rule_counts(dataset.dataset_candidates(golden_sources(spark))).collect()}
    assert sorted(counts) == [1, 2, 3, 4, 5, 6, 7]
    assert sum(counts.values()) == 13


def test_sampled_salting_gives_same_rows(spark, medium):
    from recallgrid.sources.tables import read_sources
    src = read_sources(spark, medium)
    sampled = SkewConfig(parts=40)
    assert _bag(analysis.risk_analysis(src)) == _bag(analysis.risk_analysis(src, sampled))
    assert _bag(dataset.dataset_candidates(src)) == _bag(dataset.dataset_candidates(src, sampled))
