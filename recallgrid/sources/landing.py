"""Landed workbook files: readability, repeats, newest snapshots, fetching
and merging notice snapshots."""

from __future__ import annotations

import sys

import hashlib
import urllib.request

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle

# Executors run this module's Python functions without the package
# installed, so they travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from .workbooks import readable_file_ids, workbook_rows

NOTICE_SOURCE = "위해상품"


def unreadable_files(landed: DataFrame, cells: DataFrame) -> DataFrame:
    """Landed files with no cell on the first sheet."""
    return landed.join(readable_file_ids(cells), "file_id", "left_anti") \
        .select("file_id", "source_name", "uri", "landed_at")


def duplicate_deliveries(landed: DataFrame) -> DataFrame:
    """Contents (by hash) that landed more than once."""
    return landed.where(F.col("content_sha256").isNotNull()).groupBy("content_sha256").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.array_sort(F.collect_list("file_id")).alias("file_ids"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at")).where(F.col("deliveries") >= 2)


def latest_snapshot_per_source(landed: DataFrame, cells: DataFrame) -> DataFrame:
    """Per source, the readable file with the newest snapshot (then the
    greater file id); arrival time plays no part."""
    readable = landed.join(readable_file_ids(cells), "file_id", "left_semi")
    order = F.struct(F.col("snapshot_at").isNotNull(), F.col("snapshot_at"), F.col("file_id"))
    best = readable.groupBy("source_name").agg(
        F.max_by(F.struct("file_id", "uri", "snapshot_at", "landed_at"), order).alias("b"))
    return best.select("source_name", "b.file_id", "b.uri", "b.snapshot_at", "b.landed_at")


def notice_rows_by_key(landed: DataFrame, cells: DataFrame) -> DataFrame:
    """Decoded notice rows with their key and snapshot time."""
    rows = workbook_rows(landed.where(F.col("source_name") == F.lit(NOTICE_SOURCE)), cells) \
        .where(F.col("source_name") == F.lit(NOTICE_SOURCE))
    rows = rows.join(landed.select("file_id", "snapshot_at"), "file_id")
    return rows.select(
        F.try_element_at(F.col("cells"), F.lit("doc_no")).alias("doc_no"),
        F.try_element_at(F.col("cells"), F.lit("doc_cycl")).alias("doc_cycl"),
        "file_id", "row_no", "cells", "snapshot_at").where(F.col("doc_no").isNotNull())


def upsert_notices(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Keep, per (doc_no, doc_cycl) text key, the row of the newest snapshot
    (then greater file id, then greater row).  Applying the same rows twice
    changes nothing; a newer file replaces only its own keys."""
    rows = incoming if current is None else current.unionByName(incoming)
    order = F.struct(F.col("snapshot_at").isNotNull(), F.col("snapshot_at"),
                     F.col("file_id"), F.col("row_no"))
    best = rows.groupBy("doc_no", "doc_cycl").agg(
        F.max_by(F.struct("file_id", "row_no", "cells", "snapshot_at"), order).alias("b"))
    return best.select("doc_no", "doc_cycl", "b.file_id", "b.row_no", "b.cells", "b.snapshot_at")


def notice_upsert_from_snapshots(landed: DataFrame, cells: DataFrame) -> DataFrame:
    """All landed notice workbooks merged into one current notice table."""
    return upsert_notices(None, notice_rows_by_key(landed, cells)).drop("snapshot_at")


FETCH_SCHEMA = ("file_id long, uri string, fetched boolean, fetched_bytes long, "
                "sha256 string, content_matches boolean, error string")


def _fetch_batches(batches):
    for pdf in batches:
        out = []
        for file_id, uri, expected in zip(pdf["file_id"], pdf["uri"], pdf["content_sha256"]):
            try:
                with urllib.request.urlopen(uri, timeout=30) as resp:
                    body = resp.read()
                digest = hashlib.sha256(body).hexdigest()
                out.append((file_id, uri, True, len(body), digest,
                            None if expected is None else digest == expected, None))
            except Exception as exc:  # reported per file, raised by the caller
                out.append((file_id, uri, False, None, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(out, columns=["file_id", "uri", "fetched", "fetched_bytes", "sha256",
                                         "content_matches", "error"])


def fetch_sources(landed: DataFrame, strict: bool = False, partitions: int | None = None) -> DataFrame:
    """Fetch every listed file in parallel tasks and report each fetch.

    Each task opens its own locations (``file:``, ``http(s):``) and checks
    the bytes against the recorded hash.  With ``strict`` the run aborts
    on the first failed fetch, as a load must.
    """
    spark = landed.sparkSession
    manifest = landed.select("file_id", "uri", "content_sha256")
    # Files are fetched one after another within a task, so the manifest is
    # spread over the cluster's task slots.
    n = partitions or spark.sparkContext.defaultParallelism
    manifest = manifest.repartition(n, "file_id")
    report = manifest.mapInPandas(_fetch_batches, FETCH_SCHEMA)
    if strict:
        failed = report.where(~F.col("fetched")).select("uri", "error").limit(1).collect()
        if failed:
            raise IOError(f"fetch failed for {failed[0]['uri']}: {failed[0]['error']}")
    return report


def read_workbook_files(spark, paths: list[str] | str) -> DataFrame:
    """Raw workbook files as (path, length, content) via the binary file source."""
    return spark.read.format("binaryFile").load(paths)
