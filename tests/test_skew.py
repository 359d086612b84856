"""Hot notice keys are split so that no bucket has more than a fair share."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recallgrid.operators.skew import BUCKETS, SALT, SIDE, SkewConfig, _salted, fanout_join, hot_key_plan


@pytest.mark.parametrize("inspections, companies", [(3_000_000, 1_500), (1_900, 1_900)])
def test_buckets_of_a_hot_key_have_at_most_a_fair_share(spark, inspections, companies):
    rows = [("hot", 1, inspections, companies, inspections * companies)] + [(f"k{i}", 1, 1, 1, 1) for i in range(500)]
    stats = spark.createDataFrame(rows, "doc_no string, notice_rows long, inspections long, companies long, analysis_rows long")
    plan = hot_key_plan(stats, ["doc_no"], parts=200).collect()
    assert [r["doc_no"] for r in plan] == ["hot"]
    total = sum(r[4] + r[1] + r[2] + r[3] for r in rows)
    assert inspections * companies / plan[0][BUCKETS] <= total / 200 * 1.01


def test_split_join_equals_plain_join(spark):
    notice = spark.createDataFrame([("hot", 1), ("hot", 2), ("b", 3), (None, 4)], "k string, n int")
    inspection = spark.range(50).select(F.when(F.col("id") < 45, "hot").otherwise("b").alias("k"), F.col("id").alias("i"))
    company = spark.range(9).select(F.lit("hot").alias("k"), F.col("id").alias("c"))
    got = fanout_join(notice, inspection, company, ["k"], SkewConfig(parts=16))
    want = notice.join(inspection, "k", "left").join(company, "k", "left")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_equal_rows_of_a_hot_key_fill_all_buckets(spark):
    hot = spark.createDataFrame([("hot", 10, "i")], f"k string, {BUCKETS} int, {SIDE} string")
    rows = spark.range(1000, numPartitions=4).select(F.lit("hot").alias("k"), F.lit("same").alias("i"))
    per_bucket = _salted(rows, hot, ["k"], "i", by_number=True).groupBy(SALT).count().collect()
    assert len(per_bucket) == 10 and all(r["count"] == 100 for r in per_bucket)
    notice = spark.createDataFrame([("hot", 1)], "k string, n int")
    got = fanout_join(notice, rows, rows.limit(0).withColumnRenamed("i", "c"), ["k"], SkewConfig(parts=16), stored_rows=True)
    assert got.count() == 1000
