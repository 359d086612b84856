"""Streaming intake and refresh: restarts resume and take nothing twice."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import LongType, StructField, StructType

from recallgrid.plans import etl
from recallgrid.sources.stores import ParquetStore
from recallgrid.sources.tables import read_table
from recallgrid.streaming.intake import INTAKE_COLUMNS, distinct_contents, run_intake
from recallgrid.streaming.refresh import run_refresh, workbook_table


def _bag(df):
    return sorted((tuple(r) for r in df.select(*INTAKE_COLUMNS).collect()), key=repr)


def test_intake_resumes_after_restart(spark, medium):
    landed = read_table(spark, medium, "landed_file")
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    store = ParquetStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    progress = tempfile.mkdtemp(prefix="progress-", dir="/tmp")
    first = landed.where(F.col("file_id") <= 3)
    rest = landed.where(F.col("file_id") > 3)
    # Files arrive as landed_file*.parquet under the landing folder.
    _move_parts_df(spark, first, landing, "landed_file-1")
    run_intake(spark, landing, store, progress)
    _move_parts_df(spark, rest, landing, "landed_file-2")
    got = run_intake(spark, landing, store, progress)
    again = run_intake(spark, landing, store, progress)
    expected = distinct_contents(landed)
    assert _bag(got) == _bag(expected) == _bag(again)


def _move_parts(src_dir, dest_dir, stem):
    import glob
    import shutil
    for i, path in enumerate(sorted(glob.glob(f"{src_dir}/*.parquet"))):
        shutil.copy(path, f"{dest_dir}/{stem}-{i}.parquet")


def _move_parts_df(spark, df, dest_dir, stem):
    tmp = tempfile.mkdtemp(prefix="part-", dir="/tmp")
    df.coalesce(1).write.mode("overwrite").parquet(tmp + "/p")
    _move_parts(tmp + "/p", dest_dir, stem)


def test_refresh_runs_once_per_batch(spark, small):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    _move_parts_df(spark, read_table(spark, small, "landed_file"), landing, "landed_file-1")
    store = ParquetStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    etl.seed_store(store, {"run_history": read_table(spark, small, "run_history")})
    progress = tempfile.mkdtemp(prefix="progress-", dir="/tmp")
    cells = read_table(spark, small, "sheet_cell")
    before = store.read("run_history").count()
    hist = run_refresh(spark, landing, cells, store, progress)
    statuses = [r.status for r in hist.orderBy("id").collect()[before:]]
    assert len(statuses) == 2
    appended = etl._dataset_table(store).count()
    run_refresh(spark, landing, cells, store, progress)
    assert store.read("run_history").count() == before + 2
    assert etl._dataset_table(store).count() == appended


class _FailingAnalysisStore(ParquetStore):
    """A store whose analysis write fails, to exercise the failure path."""

    def write(self, df, name, mode="overwrite", partition_by=None):
        if name == "risk_analysis":
            raise IOError("analysis table is not writable")
        super().write(df, name, mode, partition_by)


def test_failed_refresh_is_recorded_and_tried_again(spark, small):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    _move_parts_df(spark, read_table(spark, small, "landed_file"), landing, "landed_file-1")
    folder, progress = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("store-", "progress-"))
    cells = read_table(spark, small, "sheet_cell")
    with pytest.raises(StreamingQueryException):
        run_refresh(spark, landing, cells, _FailingAnalysisStore(spark, folder), progress)
    store = ParquetStore(spark, folder)
    rows = store.read("run_history").collect()
    assert [(r.process_name, r.status) for r in rows] == [("ETL 프로세스", "실패")]
    assert "not writable" in rows[0].error_message
    assert not store.exists("training_example")

    run_refresh(spark, landing, cells, store, progress)
    rows = store.read("run_history").orderBy("id").collect()
    assert len(rows) == 3 and rows[1].process_name == "ETL 프로세스" and rows[1].status != "실패"


def test_snapshot_without_a_column_is_refused(spark, small):
    landing, folder, progress = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("landing-", "store-", "progress-"))
    _move_parts_df(spark, read_table(spark, small, "landed_file"), landing, "landed_file-1")
    # Made up for the test: no workbook has a product type.
    cells = read_table(spark, small, "sheet_cell").where("cell_text is null or cell_text != 'prdct_type_nm'")
    store = ParquetStore(spark, folder)
    with pytest.raises(StreamingQueryException, match="lacks columns"):
        run_refresh(spark, landing, cells, store, progress)
    assert [r.status for r in store.read("run_history").collect()] == ["실패"] and not store.exists("notice")


def test_numbers_with_a_unit(spark):
    texts = ["1차", " 2 ", "3.0", "차", "", None]  # made up for the test
    rows = spark.createDataFrame([({"doc_cycl": t},) for t in texts], "cells map<string,string>")
    table = workbook_table(rows, StructType([StructField("doc_cycl", LongType())]))
    assert [r.doc_cycl for r in table.collect()] == [1, 2, 3, None, None, None]
