"""Recurring refresh: when new workbook files land, reload, rebuild and
validate.

The landing table is a stream; every micro-batch with new files rebuilds the
staging tables from the newest readable snapshot of each source, runs the
ETL under a label that names those snapshots (so a repeated load appends no
examples twice) and validates only if the ETL succeeded.  A failed load is
recorded and ends the refresh, so that its files are tried again next time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from .. import schemas
from ..functions import rules
from ..operators.skew import SkewConfig
from ..plans.etl import HISTORY, record_run, run_etl
from ..plans.validation import run_validation
from ..sources.landing import latest_snapshot_per_source
from ..sources.tables import RecallSources
from ..sources.workbooks import header_mismatch_files, workbook_rows
from ..sources.xlsx import ingest_landed_files
from .intake import read_landing_stream


def workbook_table(rows: DataFrame, schema, by: Sequence[str] = ()) -> DataFrame:
    """Decoded workbook rows as a typed table with ``schema``'s columns
    (absent columns NULL), after the columns ``by``.  A number may have a unit, as in ``1차``; text that
    starts with no number is NULL."""
    cols = []
    for f in schema.fields:
        value = F.try_element_at(F.col("cells"), F.lit(f.name))
        if isinstance(f.dataType, NumericType):
            number = F.regexp_extract(value, r"^\s*([+-]?\d+(?:\.\d+)?)", 1)
            value = F.coalesce(value.try_cast(f.dataType), number.try_cast("decimal(38,9)").try_cast(f.dataType))
        elif f.dataType.simpleString() != "string":
            value = value.try_cast(f.dataType)
        cols.append(value.alias(f.name))
    return rows.select(*by, *cols)


def sources_from_workbooks(landed: DataFrame, cells: DataFrame) -> RecallSources:
    """The three recall tables from the newest readable snapshot of each."""
    latest = latest_snapshot_per_source(landed, cells).select("file_id")
    chosen = landed.join(latest, "file_id", "left_semi")
    rows = workbook_rows(chosen, cells.join(latest, "file_id", "left_semi"))
    tables = {}
    for source, table in schemas.SOURCE_TABLES.items():
        tables[table] = workbook_table(rows.where(F.col("source_name") == F.lit(source)),
                                       schemas.SCHEMAS[table])
    return RecallSources(**tables)


def check_columns(landed: DataFrame, cells: DataFrame) -> None:
    """Refuse to load if a newest snapshot lacks one of its source's columns.

    Until all three sources have landed there are no examples that a missing column could
    spoil, so workbooks are loaded as they are.
    """
    latest = latest_snapshot_per_source(landed, cells).where(F.col("source_name").isin(list(schemas.SOURCE_TABLES))) \
        .select("file_id", "uri")
    if latest.count() < len(schemas.SOURCE_TABLES):
        return
    short = header_mismatch_files(landed, cells).where(F.size("missing") > 0).join(latest, "file_id").orderBy("file_id").collect()
    if short:  # one file per source at the most
        raise ValueError("; ".join(f"{r['uri']} lacks columns {', '.join(r['missing'])}" for r in short))


def snapshot_label(landed: DataFrame, cells: DataFrame) -> str:
    """Names the snapshots that a refresh loads: one file per source."""
    latest = latest_snapshot_per_source(landed, cells)
    chosen = latest.where(F.col("source_name").isin(list(schemas.SOURCE_TABLES))).select("file_id").collect()
    return "refresh-" + "-".join(str(n) for n in sorted(r["file_id"] for r in chosen))


def run_refresh(spark: SparkSession, landing_folder: str, cells: DataFrame | None, store,
                checkpoint: str, cfg: SkewConfig | None = None,
                clock=None, files_root: str | None = None) -> DataFrame:
    """Process every batch of newly landed files available now; returns the
    run history of the store.

    ``cells`` holds the decoded cells of the landed files; when it is None
    the workbooks under ``files_root`` are decoded on the executors.
    """
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        if batch.limit(1).count() == 0:
            return
        landed = spark.read.schema(schemas.LANDED_FILE) \
            .option("pathGlobFilter", "landed_file*.parquet").parquet(landing_folder)
        decoded = cells
        if decoded is None:
            decoded = ingest_landed_files(spark, landed, files_root) \
                .where(F.col("error").isNull()).drop("error")
        try:
            check_columns(landed, decoded)
        except ValueError as problem:
            record_run(store, rules.ETL_PROCESS, rules.STATUS_FAILURE, str(problem), clock())
            raise
        src = sources_from_workbooks(landed, decoded)
        # A failure is recorded by the run and fails the batch: the stream keeps its files for the next attempt.
        run_etl(src, store, clock(), label=snapshot_label(landed, decoded), cfg=cfg)
        run_validation(store, clock(), cfg=cfg)

    query = read_landing_stream(spark, landing_folder).writeStream \
        .option("checkpointLocation", checkpoint) \
        .foreachBatch(refresh).trigger(availableNow=True).start()
    query.awaitTermination()
    return store.read(HISTORY) if store.exists(HISTORY) else \
        spark.createDataFrame([], schemas.RUN_HISTORY)
