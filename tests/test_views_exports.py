"""Dashboard views and exports: sub-bags, stability and parsed JSON."""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
from collections import Counter

import pytest

from recallgrid.plans import jobs
from recallgrid.sources import landing


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_preview_is_stable_sub_bag(spark, folder):
    analysis_rows = Counter(tuple(r) for r in jobs.risk_analysis_rows(spark, folder).collect())
    first = [tuple(r) for r in jobs.preview_products(spark, folder).collect()]
    second = [tuple(r) for r in jobs.preview_products(spark, folder).collect()]
    assert len(first) == min(100, sum(analysis_rows.values()))
    assert Counter(first) == Counter(second)
    assert not Counter(first) - analysis_rows


def test_dashboard_products_sub_bag(spark, folder):
    products = Counter(tuple(r) for r in jobs.product_view(spark, folder).collect())
    got = Counter(tuple(r) for r in jobs.dashboard_products(spark, folder).collect())
    assert sum(got.values()) == min(100, sum(products.values()))
    assert not got - products


def test_runs_json_matches_latest_runs(spark, folder):
    latest = {r.id: r for r in jobs.latest_runs(spark, folder).collect()}
    exported = {r.id: json.loads(r.json) for r in jobs.export_runs_json(spark, folder).collect()}
    assert set(exported) == set(latest)
    for run_id, obj in exported.items():
        row = latest[run_id]
        assert set(obj) == {"id", "process_name", "status", "error_message", "created_at"}
        assert (obj["id"], obj["process_name"], obj["status"], obj["error_message"]) == \
            (row.id, row.process_name, row.status, row.error_message)
        if row.created_at is not None:
            assert obj["created_at"] == row.created_at.strftime("%Y-%m-%dT%H:%M:%S.") + \
                f"{row.created_at.microsecond // 1000:03d}Z"


def test_fetch_round_trip(spark):
    root = tempfile.mkdtemp(prefix="files-", dir="/tmp")
    rows = []
    for i, body in enumerate([b"first workbook", "두 번째".encode()]):
        path = os.path.join(root, f"f{i}.xlsx")
        with open(path, "wb") as fh:
            fh.write(body)
        rows.append((i, f"file://{path}", hashlib.sha256(body).hexdigest()))
    rows.append((9, f"file://{root}/missing.xlsx", None))
    landed = spark.createDataFrame(rows, "file_id long, uri string, content_sha256 string")
    report = {r.file_id: r for r in landing.fetch_sources(landed).collect()}
    assert report[0].fetched and report[0].content_matches and report[0].fetched_bytes == 14
    assert report[1].content_matches
    assert not report[9].fetched and report[9].error
    with pytest.raises(IOError):
        landing.fetch_sources(landed, strict=True)


def test_session_time_zone_does_not_change_results(spark, small):
    import datetime as dt
    from recallgrid.plans import etl
    from recallgrid.sources.stores import ParquetStore
    names = ["dashboard_status", "export_runs_json", "run_daily_summary", "dataset_growth", "latest_runs"]
    at = dt.datetime(2026, 3, 1, 23, 30, 5)

    def collect():
        out = {n: sorted(map(str, getattr(jobs, n)(spark, small).collect())) for n in names}
        store = ParquetStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
        out["record"] = str(etl.record_run(store, "p", "s", None, at).collect())
        return out

    before = collect()
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
        after = collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert before == after
