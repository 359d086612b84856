"""Properties on generated tables, and plan shape checks."""

from __future__ import annotations

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recallgrid import schemas
from recallgrid.operators import analysis, dataset, quality
from recallgrid.operators.skew import SkewConfig
from recallgrid.plans import jobs
from recallgrid.sources.tables import RecallSources

DOCS = st.sampled_from(["A", "B", "b", "C ", None])
CYCLES = st.sampled_from([1, 2, None])
TEXT = st.sampled_from(["대장균", "납", "보존료", "합성", "이물", "산가", "", None, " 검출", "불검출"])
CODES = st.sampled_from(["1", "21", "3", "4", "２", None])

notice_rows = st.lists(st.tuples(DOCS, CYCLES, st.sampled_from(["x", None]), st.sampled_from(["식품", "공산품"]),
                                 st.sampled_from(["한국", None]), CODES, TEXT), max_size=8)
inspection_rows = st.lists(st.tuples(DOCS, CYCLES, TEXT, TEXT), max_size=12)
company_rows = st.lists(st.tuples(DOCS, CYCLES, st.sampled_from(["제조", "수입", None])), max_size=8)


def _sources(spark, n, i, c) -> RecallSources:
    notice = [(d, y, nm, t, co, None, None, None, None, act, code, None, None, None)
              for d, y, nm, t, co, code, act in n]
    insp = [(d, y, item, None, res) for d, y, item, res in i]
    comp = [(d, y, t, "name", None, None) for d, y, t in c]
    return RecallSources(spark.createDataFrame(notice, schemas.NOTICE),
                         spark.createDataFrame(insp, schemas.INSPECTION),
                         spark.createDataFrame(comp, schemas.COMPANY))


def _expected_rows(n, i, c) -> int:
    ic = Counter((d, y) for d, y, *_ in i if d is not None and y is not None)
    cc = Counter((d, y) for d, y, *_ in c if d is not None and y is not None)
    total = 0
    for d, y, nm, t, co, _, _ in n:
        if nm is None or t is None or co is None:
            continue
        total += max(ic.get((d, y), 0), 1) * max(cc.get((d, y), 0), 1)
    return total


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(notice_rows, inspection_rows, company_rows)
def test_fanout_formula_and_totals(spark, n, i, c):
    src = _sources(spark, n, i, c)
    rows = analysis.risk_analysis(src, SkewConfig(parts=40))
    expected = _expected_rows(n, i, c)
    assert rows.count() == expected
    by_type = sum(r.total_count for r in quality.hazard_by_type(rows).collect())
    by_grade = sum(r.row_count for r in quality.grade_distribution(rows).collect())
    assert by_type == by_grade == expected
    for r in dataset.training_examples(dataset.dataset_candidates(src)).collect():
        assert len(json.loads(r.input_data)) == 8


def test_results_do_not_depend_on_partitioning(spark, small):
    base = sorted(map(tuple, jobs.training_dataset(spark, small).collect()), key=repr)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = sorted(map(tuple, jobs.training_dataset(spark, small).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert base == other


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_analysis_and_dataset_plans_stay_in_the_jvm(spark, small):
    for df in (jobs.risk_analysis_rows(spark, small), jobs.training_dataset(spark, small),
               jobs.hazard_by_type(spark, small), jobs.duplicate_keys(spark, small)):
        plan = _plan(df)
        for bad in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, bad


def test_scans_are_pruned(spark, small):
    plan = _plan(jobs.hazard_by_type(spark, small))
    # The inspection and company inputs are read for their keys only.
    assert "ReadSchema: struct<doc_no:string,doc_cycl:bigint>" in plan


# Made-up notice numbers that are equal or not under folding: case, an
# accent, trailing and leading spaces, decomposed Hangul, a full-width digit.
FOLD_DOCS = st.sampled_from(["Ab-1", "ab-1", "AB-1 ", " ab-1", "A\u0301b-1", "\uac00-1",
                             "\u1100\u1161-1", "ab-\uff11", None])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(FOLD_DOCS, CYCLES), max_size=6),
       st.lists(st.tuples(FOLD_DOCS, CYCLES), max_size=8),
       st.lists(st.tuples(FOLD_DOCS, CYCLES), max_size=6))
def test_folded_join_matches_python(spark, n, i, c):
    from recallgrid.functions.folding import fold_text_value
    notice = [(d, y, "x", "식품", "한국", None, None, None, None, None, "1", None, None, None) for d, y in n]
    insp = [(d, y, f"item{k}", None, "r") for k, (d, y) in enumerate(i)]
    comp = [(d, y, "제조", f"name{k}", None, None) for k, (d, y) in enumerate(c)]
    src = RecallSources(spark.createDataFrame(notice, schemas.NOTICE),
                        spark.createDataFrame(insp, schemas.INSPECTION),
                        spark.createDataFrame(comp, schemas.COMPANY))

    def key(d, y):
        return None if d is None or y is None else (fold_text_value(d), y)

    want = Counter()
    for d, y in n:
        k = key(d, y)
        items = [row[2] for row in insp if k is not None and key(row[0], row[1]) == k] or [None]
        names = [row[3] for row in comp if k is not None and key(row[0], row[1]) == k] or [None]
        for it in items:
            for nm in names:
                want[(d, y, it, nm)] += 1
    got = Counter((r.doc_no, r.doc_cycl, r.inspection_item, r.company_name)
                  for r in analysis.risk_analysis_folded(src).collect())
    assert got == want
