"""Recurring refresh from downloaded workbooks that recovers from failures.

The downloads are a stream.  A cycle whose three workbooks are readable and complete replaces
the staging tables and the analysis in one step and appends its examples; any other cycle
changes nothing, and the last good one goes on serving.  Table ``refresh_cycles`` gets a row
per finished cycle, from which the next one takes over the state, also after a restart: a
cycle that was stopped halfway is done again, and a finished one never is.  Cycles that arrive
together are computed together, so many small ones take hardly longer than one.
"""

from __future__ import annotations

import datetime as dt
import traceback
import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import rules
from ..operators import analysis, dataset
from ..operators.skew import SkewConfig
from ..plans.etl import (ANALYSIS, DATASET, DATASET_SCHEMA, RUN_LABEL, append_runs, conform,
                         record_run, record_runs)
from ..plans.validation import FINDING_COLUMNS, REPORT, findings
from ..session import stored
from ..sources.downloads import Downloads, download_workbooks
from ..sources.tables import RecallSources
from .refresh import workbook_table

CYCLES = "refresh_cycles"
CYCLE = "cycle_id"
CYCLE_SCHEMA = ("cycle_id long, status string, failed_sources array<string>, serving_cycle long, "
                "analysis_rows long, new_examples long, dataset_rows long")


def staged_tables(rows: DataFrame, store) -> dict[str, str]:
    """Write one cycle's rows as typed source tables without showing them yet: their folders."""
    of = lambda source: rows.where(F.col("source_name") == source)
    return {table: store.stage(conform(workbook_table(of(source), schemas.SCHEMAS[table]), schemas.SCHEMAS[table], table), table)
            for source, table in schemas.SOURCE_TABLES.items()}


def load_downloads(fetched: DataFrame, store) -> DataFrame:
    """Load downloads, of any number of cycles: the rows of all cycles that can be loaded.

    The newest of them replaces the staging tables, all three in one step; where its workbooks
    lack a column, the table has NULL.  If no cycle can be loaded, the staging tables stay as
    they are.  Table ``failed_downloads`` lists failed and unreadable workbooks by address.
    """
    downloads = Downloads(fetched)
    store.write(downloads.problems(), "failed_downloads")
    loaded = downloads.loaded_files()
    rows = stored(downloads.rows(loaded), "loaded-rows")
    newest = loaded.agg(F.max("cycle_id")).first()[0]
    if newest is not None:
        store.switch(staged_tables(rows.where(F.col("cycle_id") == newest), store))
    return rows


def load_from_addresses(addresses: DataFrame, store, cycle_id: int = 1) -> DataFrame:
    """Download each listed workbook (source_name, uri) once, load all three and return their rows.

    If one of them can't be fetched or read, nothing is staged and an error names it.
    """
    rows = load_downloads(download_workbooks(addresses, cycle_id), store)
    problems = store.read("failed_downloads").orderBy("source_name").collect()  # three sources at the most
    if problems or rows.isEmpty():
        raise OSError("nothing was loaded: " + ("; ".join(f"{r['uri']}: {r['error']}" for r in problems) or "a source is not listed"))
    return rows


def _problems(found: dict[str, Row]) -> dict[str, str]:
    """What keeps a cycle's workbooks, by source, from being loaded."""
    problems = {}
    for source in schemas.SOURCE_TABLES:
        row = found.get(source)
        if row is None:
            problems[source] = "not downloaded"
        elif row["error"]:
            problems[source] = f"{row['uri']}: {row['error']}"
        elif row["missing"]:
            problems[source] = f"{row['uri']}: lacks columns {', '.join(row['missing'])}"
    return problems


class _Loads:
    """The tables, examples and findings of good cycles, computed for all of them together.

    ``tables`` has each cycle's staged folders, ``analysis_rows`` and ``new_examples`` its counts.
    """

    def __init__(self, downloads: Downloads, times: dict[int, dt.datetime], store, dataset_rows: int, cfg: SkewConfig | None):
        spark = store.spark
        runs = spark.createDataFrame([(c, f"cycle-{c}", at) for c, at in times.items()],
                                     f"{CYCLE} long, {RUN_LABEL} string, created_at timestamp_ntz")
        rows = stored(downloads.rows(downloads.files.join(F.broadcast(runs), CYCLE, "left_semi")), "loaded-rows")
        staged, versions = {}, {}

        def stage(table: str, versioned: DataFrame) -> None:
            path, versions[table] = store.stage_versions(versioned, table, CYCLE)
            staged[table] = store.read_staged(path, versioned.schema)
            if len(versions[table]) < len(times):  # cycles without a row in this table
                empty = store.stage(spark.createDataFrame([], versioned.drop(CYCLE).schema), table)
                versions[table] = {str(c): empty for c in times} | versions[table]

        for source, table in schemas.SOURCE_TABLES.items():
            stage(table, workbook_table(rows.where(F.col("source_name") == source), schemas.SCHEMAS[table], [CYCLE]))
        sources = RecallSources(**staged)
        stage(ANALYSIS, analysis.risk_analysis(sources, cfg, [CYCLE]))
        self.tables = {c: {table: folders[str(c)] for table, folders in versions.items()} for c in times}

        examples = dataset.training_examples(dataset.dataset_candidates(sources, cfg, [CYCLE]), [CYCLE])
        appended = append_runs(store, examples, runs, CYCLE)
        self.new_examples = {c: appended.get(f"cycle-{c}", 0) for c in times}

        try:
            found = stored(findings(staged, staged[ANALYSIS], runs.select(CYCLE)), "findings")
        except Exception as exc:
            message = "".join(traceback.format_exception_only(type(exc), exc)).strip()
            record_run(store, rules.VALIDATION_PROCESS, rules.STATUS_FAILURE, message, max(times.values()))
            raise
        self.analysis_rows = {r[CYCLE]: r["value"] for r in found.where(
            (F.col("check") == "row_count") & (F.col("subject") == ANALYSIS)).collect()}  # one row per cycle
        totals = accumulate(self.new_examples[c] for c in times)
        sizes = spark.createDataFrame([(c, "row_count", DATASET, "rows", dataset_rows + n, "info") for c, n in zip(times, totals)], found.schema)
        self.findings = found.unionByName(sizes)


def refresh_cycles(downloads: Downloads, times: dict[int, dt.datetime], before: tuple, store, cfg: SkewConfig | None = None) -> None:
    """Run cycles, given with their times in the order of their numbers; ``before`` is the last one's row of ``refresh_cycles``.

    What the good ones load is computed together.  Then one cycle after another shows its tables,
    and those that were reached are recorded, also if one fails.
    """
    spark = store.spark
    files: dict[int, dict[str, Row]] = {c: {} for c in times}
    for r in downloads.files.collect():  # one row per cycle and source
        files[r[CYCLE]][r["source_name"]] = r
    problems = {c: _problems(found) for c, found in files.items()}
    good = {c: at for c, at in times.items() if not problems[c]}
    size = store.read(DATASET, DATASET_SCHEMA).where(~F.coalesce(F.col(RUN_LABEL).isin([f"cycle-{c}" for c in good]), F.lit(False))).count() \
        if good and store.exists(DATASET) else 0
    loads = _Loads(downloads, good, store, size, cfg) if good else None
    finished, outcomes, reports = [], [], []
    try:
        for cycle_id, at in times.items():
            _, _, _, serving, analysis_rows, _, dataset_rows = before
            failed, new_examples = sorted(problems[cycle_id]), 0
            if failed:
                message = "; ".join(f"{source}: {problems[cycle_id][source]}" for source in failed)
                outcomes.append((rules.ETL_PROCESS, rules.STATUS_FAILURE, message, at))
            else:
                store.switch(loads.tables[cycle_id])
                serving, analysis_rows, new_examples = cycle_id, loads.analysis_rows[cycle_id], loads.new_examples[cycle_id]
                outcomes += [(process, rules.STATUS_SUCCESS, None, at) for process in (rules.ETL_PROCESS, rules.VALIDATION_PROCESS)]
                reports.append((cycle_id, at, uuid.uuid4().hex))
            before = (cycle_id, rules.STATUS_FAILURE if failed else rules.STATUS_SUCCESS, failed, serving,
                      analysis_rows, new_examples, dataset_rows + new_examples)
            finished.append(before)
    finally:
        if reports:
            listed = spark.createDataFrame(reports, f"{CYCLE} long, checked_at timestamp_ntz, report_id string")
            store.write(loads.findings.join(F.broadcast(listed), CYCLE).select(*FINDING_COLUMNS, "checked_at", "report_id"), REPORT, mode="append")
        if finished:
            record_runs(store, outcomes)
            store.write(spark.createDataFrame(finished, CYCLE_SCHEMA), CYCLES, mode="append")
    store.remove_replaced()


def run_cycles(spark: SparkSession, folder: str, store, checkpoint: str, cfg: SkewConfig | None = None) -> DataFrame:
    """Run every cycle downloaded since the last call; returns table ``refresh_cycles``.

    ``folder`` receives ``workbook_fetch*.parquet`` files or folders, each with all downloads of its
    cycles.  Cycles run in the order of their numbers; each run is recorded at the time of its
    last download.  A cycle that arrives after a later one has run is left out.
    """
    def refresh(batch: DataFrame, batch_id: int) -> None:
        times = {r["cycle_id"]: r["at"] for r in batch.where(F.col("source_name").isin(list(schemas.SOURCE_TABLES)))
                 .groupBy("cycle_id").agg(F.max("fetched_at").alias("at")).collect()}  # one row per cycle
        last = store.read(CYCLES).orderBy(F.desc("cycle_id")).first() if store.exists(CYCLES) else None
        before = tuple(last) if last else (None, None, None, None, 0, 0, 0)
        todo = sorted(c for c in times if before[0] is None or c > before[0])
        if todo:
            times = {c: (times[c] or dt.datetime(1970, 1, 1) + dt.timedelta(seconds=c)).replace(microsecond=0) for c in todo}
            later = batch if before[0] is None else batch.where(F.col(CYCLE) > before[0])
            refresh_cycles(Downloads(later), times, before, store, cfg)

    stream = spark.readStream.schema(schemas.WORKBOOK_FETCH).parquet(f"{folder.rstrip('/')}/workbook_fetch*.parquet")
    stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh) \
        .trigger(availableNow=True).start().awaitTermination()
    return store.read(CYCLES) if store.exists(CYCLES) else spark.createDataFrame([], CYCLE_SCHEMA)
