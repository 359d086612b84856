"""One job per report or maintenance step, each taking (spark, folder).

``folder`` holds the recall tables as ``<name>.parquet``.  Jobs that must
also write (a store, an export) take ``store_root``; when it is not given
they use a new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import rules as _rules
from ..operators import (analysis, changes, companies, dataset, examples, history, profiling, quality,
                         severity, trends, views)
from ..operators.skew import SkewConfig
from ..session import scratch_path
from ..sources import landing, workbooks
from ..sources.downloads import Downloads
from ..sources.stores import ParquetStore
from ..sources.tables import read_sources, read_table
from ..streaming.cycles import load_downloads, run_cycles
from ..streaming.intake import run_intake
from ..streaming.refresh import run_refresh, sources_from_workbooks
from . import etl as _etl
from . import model as _model
from . import validation as _validation


def _cfg(spark: SparkSession) -> SkewConfig:
    return SkewConfig.from_session(spark)


# --- analysis -----------------------------------------------------------------

def risk_analysis_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis rows, computed (not stored)."""
    return analysis.risk_analysis(read_sources(spark, folder), _cfg(spark))


def risk_analysis_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis rows with notice numbers matched under case, accent and
    trailing-space folding, as a case-insensitive collation matches them."""
    return analysis.risk_analysis_folded(read_sources(spark, folder), _cfg(spark))


def notice_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per notice key: notice, inspection, company and analysis rows (skew)."""
    return analysis.notice_fanout(read_sources(spark, folder))


def fanout_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p90/p99 of analysis rows per notice key, exact maximum."""
    return analysis.fanout_quantiles(read_sources(spark, folder))


def notice_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Hazard flag and risk grade of every distinct (notice key, recall code)."""
    return analysis.notice_grades(read_table(spark, folder, "notice"))


def _weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Kept notice rows weighted by the analysis rows each one yields."""
    return analysis.weighted_notices(read_sources(spark, folder))


def hazard_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per product type: analysis rows and hazardous rows, most hazardous first."""
    return quality.hazard_by_type(_weighted(spark, folder), analysis.WEIGHT)


def hazard_by_type_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Hazard counts per product type, spellings equal under folding merged."""
    return quality.hazard_by_type_folded(_weighted(spark, folder), analysis.WEIGHT)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Notice keys with more than one analysis row, with their row counts."""
    return quality.duplicate_keys(_weighted(spark, folder), analysis.WEIGHT)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis rows and NULL counts of product name, country and type."""
    return quality.null_profile(_weighted(spark, folder), quality.ANALYSIS_NULL_COLUMNS,
                                analysis.WEIGHT)


def grade_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis rows per risk grade."""
    return quality.grade_distribution(_weighted(spark, folder), analysis.WEIGHT)


def invalid_grade_count(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis rows whose grade is not one of the four allowed grades."""
    return quality.invalid_grade_count(_weighted(spark, folder), analysis.WEIGHT)


def grade_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tab of analysis rows by product type and grade."""
    return quality.grade_by_type(_weighted(spark, folder), analysis.WEIGHT)


def hazard_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per country of manufacture: analysis rows, hazardous rows, their share."""
    return quality.hazard_by_country(_weighted(spark, folder), analysis.WEIGHT)


def notice_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL profile of raw notices for the fields the analysis requires."""
    return quality.null_profile(read_table(spark, folder, "notice"), {
        "null_prdct_nm": "prdct_nm", "null_plor_nm": "plor_nm",
        "null_prdct_type_nm": "prdct_type_nm"})


def invalid_recall_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Recall codes outside 1, 2 and 3, with how often each occurs."""
    return profiling.invalid_recall_codes(read_table(spark, folder, "notice"))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the three sources, the analysis and the dataset."""
    src = read_sources(spark, folder)
    parts = [quality.row_count(src.notice, "notice"),
             quality.row_count(src.inspection, "inspection"),
             quality.row_count(src.company, "company"),
             analysis.analysis_row_count(src).selectExpr("'risk_analysis' AS table_name", "row_count"),
             quality.row_count(read_table(spark, folder, "training_example"), "training_example")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dropped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Inspection and company rows that reach no analysis row, by reason."""
    return profiling.dropped_rows(read_sources(spark, folder))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each source that exactly repeat another row."""
    src = read_sources(spark, folder)
    return profiling.exact_duplicate_rows(
        {"notice": src.notice, "inspection": src.inspection, "company": src.company})


def notice_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Notice keys published with differing contents (corrected re-issues)."""
    return profiling.notice_key_conflicts(read_table(spark, folder, "notice"))


def overlong_values(spark: SparkSession, folder: str) -> DataFrame:
    """Text too long for 255-character relational columns, by column."""
    src = read_sources(spark, folder)
    return profiling.overlong_values(
        {"notice": src.notice, "inspection": src.inspection, "company": src.company})


def fold_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Values written in several spellings equal under folding."""
    notice = read_table(spark, folder, "notice")
    company = read_table(spark, folder, "company")
    return profiling.fold_groups({
        "notice.prdct_type_nm": notice.select("prdct_type_nm"),
        "notice.plor_nm": notice.select("plor_nm"),
        "notice.prdct_nm": notice.select("prdct_nm"),
        "company.bzenty_nm": company.select("bzenty_nm"),
    })


def company_repeat_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Registration numbers on several notices, with their name spellings."""
    return companies.company_repeat_offenders(read_table(spark, folder, "company"))


def repeat_offender_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of notices linked through shared registration numbers."""
    return companies.repeat_offender_components(read_table(spark, folder, "company"))


# --- training dataset ------------------------------------------------------------

def dataset_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct combinations of the ten fields that feed training examples."""
    return dataset.dataset_candidates(read_sources(spark, folder), _cfg(spark))


def dataset_candidates_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset candidates with values equal under folding merged."""
    return dataset.dataset_candidates_folded(dataset_candidates(spark, folder))


def training_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """One example per candidate: JSON input, rule-written recall reason."""
    return dataset.training_examples(dataset_candidates(spark, folder))


def reason_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Examples produced by each of the seven recall-reason rules."""
    return dataset.reason_rule_counts(dataset_candidates(spark, folder))


def new_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Current examples that the accumulated dataset does not hold yet."""
    return examples.new_examples(training_dataset(spark, folder),
                                 read_table(spark, folder, "training_example"))


def _examples(spark: SparkSession, folder: str) -> DataFrame:
    """The accumulated training dataset."""
    return read_table(spark, folder, "training_example")


def conflicting_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Stored example inputs carrying more than one output sentence."""
    return examples.conflicting_examples(_examples(spark, folder))


def dataset_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Stored examples added per day and the running total."""
    return examples.dataset_growth(_examples(spark, folder))


def approx_distinct_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct stored examples (HyperLogLog++), exact rows."""
    return examples.approx_distinct_examples(_examples(spark, folder))


# --- run history and dashboard -----------------------------------------------------

def _history(spark: SparkSession, folder: str) -> DataFrame:
    """The run history."""
    return read_table(spark, folder, "run_history")


def latest_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten newest run records."""
    return history.latest_runs(_history(spark, folder))


def status_view(spark: SparkSession, folder: str) -> DataFrame:
    """Every run record with its display class."""
    return history.status_view(_history(spark, folder))


def dashboard_status(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Status panel: the newest runs with display time and class."""
    return history.dashboard_status(_history(spark, folder), zone)


def run_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, successes and failures per day and process."""
    return history.run_daily_summary(_history(spark, folder))


def last_run_per_process(spark: SparkSession, folder: str) -> DataFrame:
    """Freshness per process: last run, success, failure and status."""
    return history.last_run_per_process(_history(spark, folder))


def failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Failed runs grouped by the first line of their error message."""
    return history.failure_reasons(_history(spark, folder))


def product_view(spark: SparkSession, folder: str) -> DataFrame:
    """Name, type and country of every analysis row."""
    return views.product_view(read_sources(spark, folder), _cfg(spark))


def preview_products(spark: SparkSession, folder: str) -> DataFrame:
    """One hundred analysis rows, the same on every call."""
    return views.preview_products(read_sources(spark, folder), 100, _cfg(spark))


def dashboard_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product panel: name, type and country of up to 100 analysis rows."""
    return views.dashboard_products(read_sources(spark, folder), 100, _cfg(spark))


# --- landed workbooks -----------------------------------------------------------------

def _landing(spark: SparkSession, folder: str):
    """Landed files and their decoded cells."""
    return read_table(spark, folder, "landed_file"), read_table(spark, folder, "sheet_cell")


def workbook_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded workbook rows: first sheet, header row, NA tokens as NULL."""
    return workbooks.workbook_rows(*_landing(spark, folder))


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """One Spark type per workbook column across a source's files."""
    return workbooks.infer_column_types(*_landing(spark, folder))


def schema_drift_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook columns whose cell kinds disagree between files."""
    return workbooks.schema_drift_columns(*_landing(spark, folder))


def header_mismatch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Readable workbooks whose header differs from the expected columns."""
    return workbooks.header_mismatch_files(*_landing(spark, folder))


def unreadable_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files with no cell on their first sheet."""
    return landing.unreadable_files(*_landing(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """File contents that landed more than once."""
    return landing.duplicate_deliveries(read_table(spark, folder, "landed_file"))


def latest_snapshot_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, the newest readable snapshot to load."""
    return landing.latest_snapshot_per_source(*_landing(spark, folder))


def notice_upsert_from_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """All landed notice workbooks merged, newest snapshot per key."""
    return landing.notice_upsert_from_snapshots(*_landing(spark, folder))


def fetch_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch every landed file in parallel and report each fetch."""
    return landing.fetch_sources(read_table(spark, folder, "landed_file"))


# --- jobs that write to a store ---------------------------------------------------------


def _store(spark: SparkSession, store_root: str | None, name: str = "store") -> ParquetStore:
    """The store at ``store_root``, or a new one under the checkpoint folder."""
    return ParquetStore(spark, store_root or scratch_path(spark, name))


def _seeded(spark: SparkSession, folder: str, store_root: str | None,
            tables=("training_example", "run_history")) -> ParquetStore:
    """A store holding copies of the given accumulated tables."""
    store = _store(spark, store_root)
    _etl.seed_store(store, {t: read_table(spark, folder, t) for t in tables})
    return store


def risk_analysis(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Build the analysis and store it as table risk_analysis (replacing it)."""
    store = _store(spark, store_root)
    store.write(risk_analysis_rows(spark, folder), _etl.ANALYSIS, mode="overwrite")
    return store.read(_etl.ANALYSIS)


def stage_sources(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Write the three sources as staging tables; report their row counts."""
    return _etl.stage_sources(read_sources(spark, folder), _store(spark, store_root))


def replicate_sources(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Copy staging tables, schema and rows, from one store to another."""
    source = _store(spark, None, "source-store")
    _etl.stage_sources(read_sources(spark, folder), source)
    return _etl.replicate_sources(source, _store(spark, store_root, "target-store"))


def ensure_tables(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Create the missing target tables and report which existed."""
    store = _seeded(spark, folder, store_root)
    _etl.stage_sources(read_sources(spark, folder), store)
    return _etl.ensure_tables(store, _cfg(spark))


def record_run(spark: SparkSession, folder: str, store_root: str | None = None,
               process: str = _rules.ETL_PROCESS, status: str = _rules.STATUS_SUCCESS,
               message: str | None = None, at=None) -> DataFrame:
    """Append one run outcome to the run history."""
    store = _seeded(spark, folder, store_root, ("run_history",))
    return _etl.record_run(store, process, status, message, at)


def append_dataset(spark: SparkSession, folder: str, store_root: str | None = None,
                   at=None, label: str | None = None) -> DataFrame:
    """Append this run's examples and return the whole dataset afterwards."""
    store = _seeded(spark, folder, store_root, ("training_example",))
    _etl.append_dataset(store, training_dataset(spark, folder), at, label)
    return _etl._dataset_table(store)


def dataset_overwrite(spark: SparkSession, folder: str, store_root: str | None = None,
                      at=None) -> DataFrame:
    """Replace the dataset with this run's examples, numbered from 1."""
    store = _seeded(spark, folder, store_root, ("training_example",))
    return _etl.overwrite_dataset(store, training_dataset(spark, folder), at)


def etl_run(spark: SparkSession, folder: str, store_root: str | None = None,
            at=None, label: str | None = None) -> DataFrame:
    """The whole ETL against a store holding the given dataset and history;
    returns the examples this run appended."""
    store = _seeded(spark, folder, store_root)
    return _etl.run_etl(read_sources(spark, folder), store, at, label, _cfg(spark))


def validation_run(spark: SparkSession, folder: str, store_root: str | None = None,
                   at=None) -> DataFrame:
    """Validation against staged sources and the given dataset and history
    (the analysis table is rebuilt because the store lacks it)."""
    store = _seeded(spark, folder, store_root)
    _etl.stage_sources(read_sources(spark, folder), store)
    return _validation.run_validation(store, at, cfg=_cfg(spark))


def dataset_dedup(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Write and return the dataset compacted to one row per example."""
    store = _store(spark, store_root)
    store.write(examples.dataset_dedup(_examples(spark, folder)), "training_example_compact")
    return store.read("training_example_compact")


def dataset_json_check(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Failing examples; they are also written to a quarantine table."""
    store = _store(spark, store_root)
    checked = examples.json_problems(_examples(spark, folder))
    store.write(checked.where("problem IS NOT NULL"), "training_example_quarantine")
    return store.read("training_example_quarantine").select("id", "problem")


def export_dataset_jsonl(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Write the dataset as JSON-lines files; return (id, line)."""
    out = _store(spark, store_root).path("training_example_jsonl")
    lines = examples.export_lines(_examples(spark, folder))
    lines.select("line").write.mode("overwrite").text(out)
    return lines


def export_runs_json(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Write and return the ten newest runs as JSON objects."""
    out = _store(spark, store_root).path("latest_runs_json")
    objs = history.runs_as_json(_history(spark, folder))
    objs.select("json").coalesce(1).write.mode("overwrite").text(out)
    return objs


def quarantine_unreadable(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """List unreadable files and write the list as the quarantine table."""
    store = _store(spark, store_root)
    store.write(unreadable_files(spark, folder), "quarantined_files")
    return store.read("quarantined_files")


def load_landed_workbooks(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Decode landed workbooks into typed staging tables, one per source;
    unreadable files are reported in table ``unreadable_files``."""
    landed, cells = _landing(spark, folder)
    store = _store(spark, store_root)
    store.write(landing.unreadable_files(landed, cells), "unreadable_files")
    src = sources_from_workbooks(landed, cells)
    return _etl.stage_sources(src, store)


def workbook_rows_staged(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Decoded workbook rows, after writing the unreadable-file report and
    one staging table per source to the store."""
    load_landed_workbooks(spark, folder, store_root)
    return workbook_rows(spark, folder)


def load_workbooks(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Rows of every refresh cycle whose three downloaded workbooks are readable; the newest
    such cycle replaces the staging tables, and failed downloads are reported."""
    return load_downloads(read_table(spark, folder, "workbook_fetch"), _store(spark, store_root))


def refresh_cycles(spark: SparkSession, folder: str, store_root: str | None = None,
                   checkpoint: str | None = None) -> DataFrame:
    """Refresh cycle by cycle from downloaded workbooks; one row per cycle with its outcome."""
    return run_cycles(spark, folder, _store(spark, store_root), checkpoint or scratch_path(spark, "progress"), _cfg(spark))


def notice_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Notices that each refresh cycle added, changed or withdrew."""
    downloads = Downloads(read_table(spark, folder, "workbook_fetch"))
    notices = downloads.loaded_files().where(F.col("source_name") == landing.NOTICE_SOURCE)
    columns = [f.name for f in schemas.NOTICE.fields]
    present = F.array_except(F.array(*map(F.lit, columns)), "missing")
    return changes.notice_changes(downloads.rows(notices), notices.select("cycle_id", present.alias("columns")), columns)


def duplicate_keys_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate notice keys, with spellings equal under folding as one key."""
    return analysis.duplicate_keys_folded(read_sources(spark, folder))


def limit_exceedance(spark: SparkSession, folder: str) -> DataFrame:
    """Per tested item: by how much failed inspections exceed the permitted limit."""
    return severity.limit_exceedance(read_table(spark, folder, "inspection"))


def run_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken series of failed runs: begin, recovery, duration and reasons."""
    return history.run_outages(read_table(spark, folder, "run_history"))


def upsert_notice_snapshots(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Upsert all landed notice rows into the store's current notice table."""
    landed, cells = _landing(spark, folder)
    store = _store(spark, store_root)
    incoming = landing.notice_rows_by_key(landed, cells)
    current = store.read("notice_current") if store.exists("notice_current") else None
    merged = landing.upsert_notices(current, incoming).checkpoint()
    store.write(merged, "notice_current", mode="overwrite")
    return store.read("notice_current").drop("snapshot_at")


def landing_intake_stream(spark: SparkSession, folder: str, store_root: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Take in landed files as a stream, each distinct content once; the
    progress folder makes a rerun resume instead of starting over."""
    store = _store(spark, store_root)
    return run_intake(spark, folder, store, checkpoint or scratch_path(spark, "intake-progress"))


def scheduled_refresh(spark: SparkSession, folder: str, store_root: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Refresh from landed workbooks; returns the run history afterwards."""
    store = _seeded(spark, folder, store_root)
    cells = read_table(spark, folder, "sheet_cell")
    return run_refresh(spark, folder, cells, store,
                       checkpoint or scratch_path(spark, "refresh-progress"), _cfg(spark))


def reason_sentence_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the recall-reason sentence model."""
    return _model.evaluate(_examples(spark, folder))


# --- trends -----------------------------------------------------------------------------

def date_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per notice date column and recognised date format."""
    return trends.date_format_profile(read_table(spark, folder, "notice"))


def monthly_recall_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per report month: notices, analysis, hazardous and danger rows."""
    return trends.monthly_recall_trend(read_sources(spark, folder))


def recall_start_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per product type: days from report to recall start."""
    return trends.recall_start_lag(read_table(spark, folder, "notice"))


def grade_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How the risk grade moves between consecutive cycles of a notice."""
    return trends.grade_transitions(read_table(spark, folder, "notice"))


def business_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Business names equal up to case, accents, spaces and designators."""
    return companies.business_name_variants(read_table(spark, folder, "company"))


def dataset_run_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset run: distinct examples, and how many are new or gone."""
    return examples.dataset_run_changes(_examples(spark, folder))
