"""Column functions on edge-case text."""

from __future__ import annotations

from pyspark.sql import functions as F

from recallgrid.functions import rules
from recallgrid.functions.folding import fold_key, fold_text_value


def test_grade_substrings(spark):
    codes = ["1", "21", "32", "3", "4", None, "２", "1 ", "10"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r.g for r in df.select(rules.risk_grade(F.col("c")).alias("g")).collect()]
    assert got == ["위험", "위험", "주의", "관심", "정상", "정상", "정상", "위험", "위험"]


def test_strip_like_python(spark):
    samples = ["\t소브산 ", "　타르 ", "\u001f값\u001c", " ", "", "a b", " x "]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r.t for r in df.select(rules.strip_unicode(F.col("s")).alias("t")).collect()]
    assert got == [s.strip() for s in samples]


def test_text_before_detected(spark):
    df = spark.createDataFrame([("\t소브산　검출",), ("검출",), ("불검출 검출",)], "s string")
    got = [r.t for r in df.select(rules.text_before(F.col("s"), "검출").alias("t")).collect()]
    assert got == ["소브산", "", "불"]


def test_blank_is_not_whitespace(spark):
    df = spark.createDataFrame([("x", " ", "조치"), ("x", "", "조치"), ("x", "", "")],
                               "item string, result string, action string")
    got = [r.o for r in df.select(rules.recall_reason(F.col("item"), F.col("result"),
                                                      F.col("action")).alias("o")).collect()]
    assert got == ["x 기준 부적합으로 인한 회수", "조치", "검사결과 부적합"]


def test_fold_key_rules(spark):
    values = ["Cafe", "café ", "CAFE", " cafe", "납", "남", "２", "2", "㈜가", "(주)가",
              "가", "가", "Straße", "STRASSE"]
    folded = [fold_text_value(v) for v in values]
    assert folded[0] == folded[1] == folded[2]
    assert folded[3] != folded[0]
    assert folded[4] != folded[5]
    assert folded[6] != folded[7]
    assert folded[8] != folded[9]
    assert folded[10] == folded[11]
    assert folded[12] == folded[13]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v string")
    got = [r.k for r in df.select(fold_key("v").alias("k")).collect()]
    assert got == folded + [None]


def test_success_class(spark):
    df = spark.createDataFrame([("성공",), ("success",), ("실패",), (None,), ("성공 ",)], "s string")
    got = [r.c for r in df.select(rules.success_class(F.col("s")).alias("c")).collect()]
    assert got == ["status-success"] + ["status-error"] * 4


def test_with_fold_key_matches_python(spark):
    from recallgrid.functions.folding import with_fold_key
    values = ["2024-0000000001", "２０24-1", "Café ", "CAFE", "가나 ", None, "ＡB"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.k for r in with_fold_key(df, "v", "k").collect()}
    assert got == {i: fold_text_value(v) for i, v in enumerate(values)}


def test_command_line_runner_writes_result(spark, small):
    import json
    import tempfile
    from pathlib import Path
    from recallgrid.__main__ import job_names, main
    assert "hazard_by_type" in job_names() and "etl_run" in job_names()
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/h"
    main(["hazard_by_type", small, "--out", out, "--format", "json"])
    rows = [json.loads(line) for p in Path(out).glob("*.json") for line in p.read_text().splitlines()]
    from recallgrid.plans import jobs
    assert {r["product_type"] for r in rows} == {r.product_type for r in jobs.hazard_by_type(spark, small).collect()}
