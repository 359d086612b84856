"""Jobs that are called again on one store keep what is there."""

from __future__ import annotations

import datetime as dt

import pytest

from recallgrid.plans import etl, jobs
from recallgrid.sources import xlsx
from recallgrid.sources.stores import ParquetStore

AT = dt.datetime(2026, 5, 1)


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_second_run_keeps_history_and_examples(spark, small, tmp_path, mode):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        root = str(tmp_path / "store")
        ids = [jobs.record_run(spark, small, root).first()["id"] for _ in range(2)]
        assert ids[1] == ids[0] + 1
        seeded = spark.read.parquet(f"{small}/training_example.parquet").count()
        added = [jobs.append_dataset(spark, small, root, AT, label).count() for label in ("a", "b", "b")]
        assert added[1] - added[0] == added[0] - seeded > 0
        assert added[2] == added[1]
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_half_written_run_is_completed(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path / "store"))
    examples = spark.createDataFrame([(f"in{i}", f"out{i}") for i in range(20)], "input_data string, output_text string")
    # A stopped run left rows in its partition, but no record that it was applied.
    left = etl.stamp_examples(examples.limit(5), AT, 1).selectExpr("*", "'x' as run_label")
    store.write(left, etl.DATASET, mode="append", partition_by=["run_label"])
    assert etl.append_dataset(store, examples, AT, "x").count() == 20
    assert store.read(etl.DATASET).count() == 20


def test_plain_dataset_keeps_its_rows(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path / "store"))
    examples = spark.createDataFrame([(f"in{i}", f"out{i}") for i in range(20)], "input_data string, output_text string")
    store.write(etl.stamp_examples(examples, AT, 1), etl.DATASET)
    etl.append_dataset(store, examples, AT, "x")
    assert store.read(etl.DATASET).count() == 40


def test_phonetic_guides_are_no_text():
    item = xlsx.ET.fromstring(f'<si xmlns="{xlsx.NS["m"]}"><r><t>課</t></r><r><t>長</t></r><rPh sb="0" eb="2"><t>カチョウ</t></rPh></si>')
    assert xlsx._text(item) == "課長"
