"""Source workbooks as downloaded, one set per refresh cycle, and what each cycle can load.

A download has fetch_id, cycle_id, source_name, uri and content, the bytes of an .xlsx file or
NULL if the download failed.  A cycle loads only if the workbooks of all three sources are
readable, so that tables of different cycles never meet.
"""

from __future__ import annotations

import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..session import stored
from .workbooks import header_names, workbook_rows
from .xlsx import decode_files

DOWNLOAD_SCHEMA = "fetch_id long, cycle_id long, source_name string, uri string, content binary, error string"
NO_CONTENT = "the download failed"
NO_CELLS = "the first sheet has no value"


def download_workbooks(addresses: DataFrame, cycle_id: int, timeout: float = 30) -> DataFrame:
    """Fetch each listed workbook (source_name, uri) once, in parallel tasks, as one cycle's downloads.

    A failed fetch has no content and gives its error.  The downloads are stored, so that
    later steps never fetch again.
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                content = error = None
                try:
                    with urllib.request.urlopen(row.uri, timeout=timeout) as response:
                        content = response.read()
                except (OSError, ValueError) as problem:
                    error = f"{type(problem).__name__}: {problem}"
                yield pd.DataFrame([(row.fetch_id, cycle_id, row.source_name, row.uri, content, error)],
                                   columns=["fetch_id", "cycle_id", "source_name", "uri", "content", "error"])

    listed = addresses.select("source_name", "uri").distinct()
    listed = listed.repartition(addresses.sparkSession.sparkContext.defaultParallelism, "uri") \
        .select(F.monotonically_increasing_id().alias("fetch_id"), "source_name", "uri")
    return stored(listed.mapInPandas(fetch, DOWNLOAD_SCHEMA), "downloads")


class Downloads:
    """The downloads of any number of cycles, each workbook decoded once.

    ``files`` has one row per cycle and source, the download with the greatest fetch_id:
    cycle_id, source_name, file_id, uri, error (NULL if readable) and missing, the table's
    columns that the workbook lacks.
    """

    def __init__(self, downloads: DataFrame):
        known = downloads.where(F.col("source_name").isin(list(schemas.SOURCE_TABLES)))
        newest = known.groupBy("cycle_id", "source_name").agg(F.max("fetch_id").alias("fetch_id")).select("fetch_id")
        chosen = known.join(newest, "fetch_id", "left_semi").withColumnRenamed("fetch_id", "file_id")
        decoded = stored(decode_files(chosen.where(F.col("content").isNotNull())), "workbook-cells")
        # A cell without a value counts as absent.
        self.cells = decoded.where(F.col("error").isNull() & F.col("cell_text").isNotNull()).drop("error")
        failed = decoded.where(F.col("error").isNotNull()).select("file_id", F.col("error").alias("problem"))
        headers = header_names(self.cells).groupBy("file_id").agg(F.collect_set("column_name").alias("present"))
        expected = F.create_map(*(part for source, columns in schemas.SOURCE_COLUMNS.items()
                                  for part in (F.lit(source), F.array(*map(F.lit, columns)))))
        error = F.when(F.col("no_content"), F.lit(NO_CONTENT)).when(F.col("problem").isNotNull(), F.col("problem")) \
            .when(F.col("present").isNull(), F.lit(NO_CELLS))
        self.files = stored(
            chosen.select("cycle_id", "source_name", "file_id", "uri", F.col("content").isNull().alias("no_content"))
            .join(failed, "file_id", "left").join(headers, "file_id", "left")
            .select("cycle_id", "source_name", "file_id", "uri", error.alias("error"),
                    F.array_sort(F.array_except(expected[F.col("source_name")], "present")).alias("missing")), "workbook-files")

    def loaded_files(self) -> DataFrame:
        """The files of the cycles whose three workbooks are all readable."""
        whole = self.files.where("error is null").groupBy("cycle_id").count() \
            .where(F.col("count") == len(schemas.SOURCE_TABLES)).select("cycle_id")
        return self.files.join(whole, "cycle_id", "left_semi")

    def rows(self, files: DataFrame) -> DataFrame:
        """The data rows of the given files: cycle_id, source_name, row_no and cells by header name."""
        cells = self.cells.join(files.select("file_id"), "file_id", "left_semi")
        return workbook_rows(files, cells).join(files.select("file_id", "cycle_id"), "file_id") \
            .select("cycle_id", "source_name", "row_no", "cells")

    def problems(self) -> DataFrame:
        """Failed and unreadable downloads by address."""
        return self.files.where("error is not null").select("cycle_id", "source_name", "uri", "error")
