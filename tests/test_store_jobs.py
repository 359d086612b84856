"""Store-writing steps: ids, appends, reruns, failures, ensure, replicate."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from recallgrid.functions import rules
from recallgrid.functions.jsontext import INPUT_KEYS
from recallgrid.operators import analysis, dataset
from recallgrid.plans import etl, ids, validation
from recallgrid.sources.stores import ParquetStore
from recallgrid.sources.tables import RecallSources, read_sources, read_table

from .fixtures import golden_sources

T1 = dt.datetime(2026, 5, 1, 12, 0, 0)
T2 = dt.datetime(2026, 5, 2, 12, 0, 0)


@pytest.fixture()
def store(spark):
    return ParquetStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))


def test_dense_ids_are_exact(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).cast("string").alias("a"),
                                     F.lit("x").alias("b"))
    out = ids.with_dense_ids(df.repartition(7, "a"), start=11)
    got = sorted(r.id for r in out.collect())
    assert got == list(range(11, 5011))


def test_etl_appends_once_per_label_and_records(spark, store):
    src = golden_sources(spark)
    appended = etl.run_etl(src, store, T1, label="r1")
    assert appended.count() == 13
    assert sorted(r.id for r in appended.collect()) == list(range(1, 14))
    again = etl.run_etl(src, store, T1, label="r1")
    assert again.count() == 13
    assert etl._dataset_table(store).count() == 13
    second = etl.run_etl(src, store, T2, label="r2")
    assert min(r.id for r in second.collect()) == 14
    assert etl._dataset_table(store).count() == 26
    hist = store.read("run_history").orderBy("id").collect()
    # The replayed run r1 recorded nothing new; r2 added its own row.
    assert [r.status for r in hist] == [rules.STATUS_SUCCESS] * 2
    assert [r.id for r in hist] == [1, 2]
    assert [r.created_at for r in hist] == [T1, T2]
    stored = store.read("risk_analysis")
    assert sorted(map(tuple, stored.collect()), key=repr) == \
        sorted(map(tuple, analysis.risk_analysis(src).collect()), key=repr)


def test_etl_failure_records_and_appends_nothing(spark, store):
    src = golden_sources(spark)
    broken = RecallSources(notice=src.notice.drop("prdct_nm"), inspection=src.inspection,
                           company=src.company)
    with pytest.raises(Exception):
        etl.run_etl(broken, store, T1, label="bad")
    hist = store.read("run_history").collect()
    assert len(hist) == 1 and hist[0].status == rules.STATUS_FAILURE
    assert hist[0].error_message
    assert not store.exists("training_example")


def test_overwrite_numbers_from_one(spark, store):
    src = golden_sources(spark)
    examples = dataset.training_examples(dataset.dataset_candidates(src))
    etl.append_dataset(store, examples, T1, "a")
    out = etl.overwrite_dataset(store, examples, T2)
    assert sorted(r.id for r in out.collect()) == list(range(1, 14))
    assert {r.created_at for r in out.collect()} == {T2}


def test_ensure_tables_creates_only_missing(spark, store, small):
    etl.seed_store(store, {"run_history": read_table(spark, small, "run_history")})
    etl.stage_sources(read_sources(spark, small), store)
    report = {r.table_name: (r.existed, r.row_count) for r in etl.ensure_tables(store).collect()}
    assert report["run_history"] == (True, read_table(spark, small, "run_history").count())
    assert report["training_example"] == (False, 0)
    assert report["risk_analysis"][0] is False
    assert report["risk_analysis"][1] == analysis.risk_analysis(read_sources(spark, small)).count()


def test_record_run_next_id(spark, store):
    first = etl.record_run(store, rules.ETL_PROCESS, rules.STATUS_SUCCESS, None, T1).first()
    second = etl.record_run(store, rules.VALIDATION_PROCESS, rules.STATUS_FAILURE, "x\ny", T2).first()
    assert (first.id, second.id) == (1, 2)
    assert second.error_message == "x\ny"


def test_validation_findings(spark, store):
    src = golden_sources(spark)
    etl.stage_sources(src, store)
    out = validation.run_validation(store, T1)
    rows = {(r.check, r.subject, r.metric): (r.value, r.severity) for r in out.collect()}
    assert rows[("row_count", "risk_analysis", "rows")] == (18, "info")
    assert rows[("hazard_by_type", "식품", "hazard_count")] == (11, "info")
    assert rows[("duplicate_keys", "N1/1", "dup_count")] == (6, "warn")
    assert rows[("invalid_grades", "risk_analysis", "invalid_count")] == (0, "info")
    assert store.read("run_history").first().process_name == rules.VALIDATION_PROCESS


def test_replicate_copies_schema_and_rows(spark, small):
    source = ParquetStore(spark, tempfile.mkdtemp(prefix="src-", dir="/tmp"))
    target = ParquetStore(spark, tempfile.mkdtemp(prefix="dst-", dir="/tmp"))
    etl.stage_sources(read_sources(spark, small), source)
    report = etl.replicate_sources(source, target).collect()
    for r in report:
        assert r.source_rows == r.target_rows
        assert target.read(r.table_name).schema == source.read(r.table_name).schema


def test_stage_keeps_rows_exactly(spark, store, odd):
    src = read_sources(spark, odd)
    etl.stage_sources(src, store)
    for name in ("notice", "inspection", "company"):
        a = getattr(src, name)
        b = store.read(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_examples_parse_to_eight_keys(spark, small):
    ex = dataset.training_examples(dataset.dataset_candidates(read_sources(spark, small)))
    expected = sorted(k for k, _ in INPUT_KEYS)
    for r in ex.collect():
        assert sorted(json.loads(r.input_data)) == expected


def test_catalog_store_round_trip(spark, small):
    from recallgrid.sources.stores import CatalogStore
    store = CatalogStore(spark, "recall_test")
    etl.stage_sources(read_sources(spark, small), store)
    report = {r.table_name: (r.existed, r.row_count) for r in etl.ensure_tables(store).collect()}
    assert report["risk_analysis"] == (False, analysis.risk_analysis(read_sources(spark, small)).count())
    etl.record_run(store, rules.ETL_PROCESS, rules.STATUS_SUCCESS, None, T1)
    etl.record_run(store, rules.ETL_PROCESS, rules.STATUS_SUCCESS, None, T2)
    assert [r.id for r in store.read("run_history").orderBy("id").collect()] == [1, 2]


def test_sentence_model_beats_baseline(spark, medium):
    from recallgrid.plans import jobs
    row = jobs.reason_sentence_model(spark, medium).first()
    assert row.test_examples > 0
    assert row.model_accuracy > row.baseline_accuracy


def test_validation_findings_equal_single_checks(spark, store, odd):
    from recallgrid.operators import quality
    src = read_sources(spark, odd)
    etl.stage_sources(src, store)
    out = validation.run_validation(store, T1)
    got = {(r.check, r.subject, r.metric): r.value for r in out.collect()}
    a = store.read("risk_analysis")
    want = {}
    for name in ("notice", "inspection", "company"):
        want[("row_count", name, "rows")] = getattr(src, name).count()
    want[("row_count", "risk_analysis", "rows")] = a.count()
    want[("row_count", "training_example", "rows")] = 0
    for r in quality.hazard_by_type(a).collect():
        want[("hazard_by_type", r.product_type, "total_count")] = r.total_count
        want[("hazard_by_type", r.product_type, "hazard_count")] = r.hazard_count
    for r in quality.duplicate_keys(a).collect():
        subject = f"{r.doc_no if r.doc_no is not None else 'NULL'}/{r.doc_cycl if r.doc_cycl is not None else 'NULL'}"
        want[("duplicate_keys", subject, "dup_count")] = r.dup_count
    prof = quality.null_profile(a, quality.ANALYSIS_NULL_COLUMNS).first().asDict()
    for k, v in prof.items():
        want[("null_values", "risk_analysis", k)] = v
    for r in quality.grade_distribution(a).collect():
        want[("grade_distribution", r.risk_grade, "row_count")] = r.row_count
    want[("invalid_grades", "risk_analysis", "invalid_count")] = quality.invalid_grade_count(a).first()[0]
    assert got == want


def test_ensure_tables_leaves_present_tables(spark, store, small):
    etl.stage_sources(read_sources(spark, small), store)
    # A stored analysis table that someone edited down to one row.
    edited = analysis.risk_analysis(read_sources(spark, small)).limit(1)
    store.write(edited, "risk_analysis")
    report = {r.table_name: (r.existed, r.row_count) for r in etl.ensure_tables(store).collect()}
    assert report["risk_analysis"] == (True, 1)
    assert report["run_history"] == (False, 0)
