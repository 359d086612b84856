"""Queries without reference SQL against plain-Python versions."""

from __future__ import annotations

import json
import random
import statistics

import pytest
from pyspark.sql import functions as F

from recallgrid.functions.folding import fold_text_value
from recallgrid.plans import jobs

from . import brute


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_folded_analysis_count(spark, folder):
    assert jobs.risk_analysis_folded(spark, folder).count() == brute.risk_rows_folded(folder)


def test_folded_analysis_keeps_original_text(spark, folder):
    exact = jobs.risk_analysis_rows(spark, folder)
    folded = jobs.risk_analysis_folded(spark, folder)
    # Every exact pairing is also a folded pairing.
    assert exact.exceptAll(folded).count() == 0


def test_folded_duplicate_keys(spark, folder):
    groups = {}
    for r in jobs.risk_analysis_folded(spark, folder).select("doc_no", "doc_cycl").collect():
        groups.setdefault((r.doc_no and fold_text_value(r.doc_no), r.doc_cycl), []).append(r.doc_no)
    expected = {(min(g) if key[0] is not None else None, key[1], len(g)) for key, g in groups.items() if len(g) > 1}
    assert {tuple(r) for r in jobs.duplicate_keys_folded(spark, folder).collect()} == expected


def test_components(spark, folder):
    got = {f"{r.doc_no}/{'NULL' if r.doc_cycl is None else r.doc_cycl}": (r.component, r.component_size)
           for r in jobs.repeat_offender_components(spark, folder).collect()}
    assert got == brute.components(folder)


def test_dataset_dedup(spark, folder):
    got = {r.first_id: (r.input_data, r.output_text, r.copies)
           for r in jobs.dataset_dedup(spark, folder).collect()}
    assert got == brute.dedup(folder)


def test_conflicting_examples(spark, folder):
    got = {r.first_id: (r.input_data, r.outputs, list(r.output_texts))
           for r in jobs.conflicting_examples(spark, folder).collect()}
    assert got == brute.conflicts(folder)


def test_workbook_rows(spark, folder):
    got = {(r.file_id, r.row_no): (r.source_name, dict(r.cells))
           for r in jobs.workbook_rows(spark, folder).collect()}
    assert got == brute.workbook_rows(folder)


def test_approx_distinct_within_two_percent(spark, folder):
    row = jobs.approx_distinct_examples(spark, folder).first()
    ex = brute.load(folder, "training_example")
    exact = len(set(zip(ex["input_data"].where(ex["input_data"].notna(), None),
                        ex["output_text"].where(ex["output_text"].notna(), None))))
    assert abs(row.distinct_estimate - exact) <= 0.02 * exact
    assert row.rows == len(ex)


def test_fanout_quantiles_within_rank_tolerance(spark, folder):
    values = sorted(r.analysis_rows for r in jobs.notice_fanout(spark, folder).collect())
    q = jobs.fanout_quantiles(spark, folder).first()
    n = len(values)
    assert q.keys == n and q.max_rows == values[-1]
    import math
    for p, got in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        target = math.ceil(p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_json_check_on_made_up_rows(spark):
    # Made-up stored examples, one per failure kind.
    good = ('{"제품명":"a","제조국":"b","제품유형":"c","제조일자":null,"유통기한":null,'
            '"검사결과":"d","업체유형":null,"위험도등급":"위험"}')
    rows = [(1, good, "x"), (2, "not json", "x"), (3, "[1,2]", "x"),
            (4, '{"제품명":"a"}', "x"), (5, good.replace("위험\"", "기타\""), "x"),
            (6, good, ""), (7, None, "x"), (8, good.replace('"위험"', "1"), "x")]
    df = spark.createDataFrame(rows, "id long, input_data string, output_text string")
    from recallgrid.operators.examples import dataset_json_check
    got = {r.id: r.problem for r in dataset_json_check(df).collect()}
    assert got == {2: "not_json", 3: "not_object", 4: "wrong_keys", 5: "bad_grade",
                   6: "empty_output", 7: "not_json", 8: "bad_grade"}


def test_export_lines_parse(spark, folder):
    import json
    for r in jobs.export_dataset_jsonl(spark, folder).limit(50).collect():
        obj = json.loads(r.line)
        assert set(obj) == {"id", "input", "output"} and obj["id"] == r.id


def test_new_examples_excludes_held(spark, folder):
    new = jobs.new_examples(spark, folder)
    cur = jobs.training_dataset(spark, folder)
    assert new.count() <= cur.count()
    assert new.select(F.col("output_text")).where(F.col("output_text").isNull()).count() == 0


@pytest.fixture(params=["small", "odd", "large"])
def any_folder(request, data_root):
    name = {"small": "sf0.001", "odd": "odd", "large": "sf0.1"}[request.param]
    return f"{data_root}/{name}"


def test_infer_column_types(spark, any_folder):
    got = {(r.source_name, r.column_name): (r.spark_type, r.non_null_cells)
           for r in jobs.infer_column_types(spark, any_folder).collect()}
    assert got == brute.infer_types(any_folder)


def test_schema_drift(spark, any_folder):
    got = {(r.source_name, r.column_name): (list(r.classes), r.files)
           for r in jobs.schema_drift_columns(spark, any_folder).collect()}
    assert got == brute.drift(any_folder)


def test_header_mismatch(spark, any_folder):
    got = {r.file_id: (list(r.missing), list(r.unexpected), list(r.repeated))
           for r in jobs.header_mismatch_files(spark, any_folder).collect()}
    assert got == brute.header_mismatch(any_folder)


def test_upsert_is_idempotent_and_newest_wins(spark, medium):
    from recallgrid.sources import landing
    from recallgrid.sources.tables import read_table
    landed = read_table(spark, medium, "landed_file")
    cells = read_table(spark, medium, "sheet_cell")
    rows = landing.notice_rows_by_key(landed, cells)
    once = landing.upsert_notices(None, rows)
    twice = landing.upsert_notices(once, rows)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    # A made-up newer snapshot of one key replaces only that key.
    key = once.orderBy("doc_no", "doc_cycl").first()
    newer = rows.where((F.col("doc_no") == key.doc_no) & (F.col("doc_cycl") == key.doc_cycl)).limit(1) \
        .withColumn("file_id", F.lit(10_000).cast("long")) \
        .withColumn("snapshot_at", F.lit("2026-12-31 00:00:00").cast("timestamp_ntz"))
    after = {(r.doc_no, r.doc_cycl): (r.file_id, r.row_no) for r in landing.upsert_notices(once, newer).collect()}
    before = {(r.doc_no, r.doc_cycl): (r.file_id, r.row_no) for r in once.collect()}
    changed = [k for k in after if after[k] != before.get(k)]
    assert changed == [(key.doc_no, key.doc_cycl)] and after[changed[0]][0] == 10_000
    assert set(after) == set(before)


def test_recall_start_lag(spark, folder):
    import datetime as dt
    import re
    notice = brute.records(brute.load(folder, "notice"))

    def parse(t):
        if t is None:
            return None
        for shape, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{8}", "%Y%m%d"),
                           (r"\d{4}\.\d{2}\.\d{2}", "%Y.%m.%d"),
                           (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S")):
            if re.fullmatch(shape, t):
                try:
                    return dt.datetime.strptime(t, fmt).date()
                except ValueError:
                    return None
        return None

    lags = {}
    for r in notice:
        a, b = parse(r[11]), parse(r[13])
        if a and b:
            lags.setdefault(r[3], []).append((b - a).days)
    got = {r.product_type: r for r in jobs.recall_start_lag(spark, folder).collect()}
    assert set(got) == set(lags)
    for k, v in lags.items():
        assert got[k].notices == len(v) and got[k].max_days == max(v)
        assert abs(got[k].mean_days - sum(v) / len(v)) < 1e-9


def test_folded_candidates(spark, folder):
    exact = [r.asDict() for r in jobs.dataset_candidates(spark, folder).collect()]
    want = brute.folded_groups_min(exact, brute.CANDIDATE_COLUMNS)
    got = sorted((tuple(r) for r in jobs.dataset_candidates_folded(spark, folder).collect()), key=repr)
    assert got == want


def test_folded_hazard_by_type(spark, folder):
    from collections import defaultdict
    from recallgrid.functions.folding import fold_text_value
    sums = defaultdict(lambda: [None, 0, 0])
    for r in jobs.hazard_by_type(spark, folder).collect():
        s = sums[fold_text_value(r.product_type)]
        s[0] = r.product_type if s[0] is None else min(s[0], r.product_type)
        s[1] += r.total_count
        s[2] += r.hazard_count
    want = sorted((tuple(v) for v in sums.values()), key=repr)
    got = sorted((tuple(r) for r in jobs.hazard_by_type_folded(spark, folder).collect()), key=repr)
    assert got == want


def test_fold_groups(spark, folder):
    got = {(r.column_name, r.representative): (list(r.spellings), r.rows)
           for r in jobs.fold_groups(spark, folder).collect()}
    assert got == brute.fold_groups(folder)


def test_new_examples_brute(spark, folder):
    held = {(brute.canonical(r[1]), r[2]) for r in brute.records(brute.load(folder, "training_example"))}
    current = [tuple(r) for r in jobs.training_dataset(spark, folder).collect()]
    want = sorted((r for r in current if (brute.canonical(r[0]), r[1]) not in held), key=repr)
    got = sorted((tuple(r) for r in jobs.new_examples(spark, folder).collect()), key=repr)
    assert got == want


def test_failure_reason_first_line(spark):
    from recallgrid.operators.history import first_line
    # Made-up error texts.
    texts = ["Traceback\r\nline two", "one line\r", "a\nb\nc", None, "\nstarts with break"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.f for r in df.select(first_line(F.col("t")).alias("f")).collect()]
    assert got == ["Traceback", "one line\r", "a", None, ""]


def test_components_on_long_chain(spark):
    from recallgrid.operators.companies import repeat_offender_components
    from recallgrid import schemas
    # Made-up chain: notice k shares a registration number with notice k+1,
    # listed in shuffled order, plus one isolated notice.
    n = 40
    rows = []
    for k in range(n - 1):
        rows.append((f"D{(k * 7) % n:03d}", 1, "제조", "x", f"R-{k}", None))
        rows.append((f"D{((k + 1) * 7) % n:03d}", 1, "제조", "x", f"R{k}", None))
    rows.append(("Z", 2, None, None, "999", None))
    comp = spark.createDataFrame(rows, schemas.COMPANY)
    got = {(r.doc_no, r.doc_cycl): (r.component, r.component_size)
           for r in repeat_offender_components(comp).collect()}
    assert got[("Z", 2)] == ("Z/2", 1)
    chain = {k: v for k, v in got.items() if k[0] != "Z"}
    assert len(chain) == n and set(chain.values()) == {("D000/1", n)}


def test_json_check_brute(spark, folder):
    expected_keys = {"제품명", "제조국", "제품유형", "제조일자", "유통기한", "검사결과", "업체유형", "위험도등급"}
    want = {}
    for r in brute.records(brute.load(folder, "training_example")):
        rid, text, out = r[0], r[1], r[2]
        try:
            obj = json.loads(text) if text is not None else None
            parsed = text is not None
        except ValueError:
            parsed = False
        if not parsed:
            problem = "not_json"
        elif not isinstance(obj, dict):
            problem = "not_object"
        elif set(obj) != expected_keys:
            problem = "wrong_keys"
        elif not isinstance(obj["위험도등급"], str) or obj["위험도등급"] not in ("위험", "주의", "관심", "정상"):
            problem = "bad_grade"
        elif out is None or out == "":
            problem = "empty_output"
        else:
            continue
        want[rid] = problem
    got = {r.id: r.problem for r in jobs.dataset_json_check(spark, folder).collect()}
    assert got == want


def test_business_name_variants(spark, folder):
    import re
    from collections import defaultdict
    from recallgrid.functions.folding import fold_text_value
    groups = defaultdict(lambda: [set(), set(), 0])
    for r in brute.records(brute.load(folder, "company")):
        name, reg = r[3], r[4]
        if name is None:
            continue
        key = fold_text_value(re.sub(r"\(주\)|㈜|주식회사|\(유\)|유한회사", "", name).strip(" "))
        g = groups[key]
        g[0].add(name)
        if reg is not None:
            g[1].add(reg.replace("-", ""))
        g[2] += 1
    want = {k: (sorted(v[0]), sorted(v[1]), v[2]) for k, v in groups.items()
            if len(v[0]) >= 2 or len(v[1]) >= 2}
    got = {r.normalized_name: (list(r.spellings), list(r.reg_nos), r.rows)
           for r in jobs.business_name_variants(spark, folder).collect()}
    assert got == want


def test_dataset_run_changes(spark, folder):
    from collections import defaultdict
    runs = defaultdict(set)
    for r in brute.records(brute.load(folder, "training_example")):
        if r[3] is not None:
            runs[r[3]].add((brute.canonical(r[1]), r[2]))
    order = sorted(runs)
    want = {}
    for k, t in enumerate(order):
        prev = runs[order[k - 1]] if k else set()
        want[t] = (len(runs[t]), len(runs[t] - prev), len(prev - runs[t]) if k else 0)
    got = {r.run_at: (r.examples, r.added, r.lost) for r in jobs.dataset_run_changes(spark, folder).collect()}
    assert got == want
