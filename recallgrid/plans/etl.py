"""The recall ETL and its steps, writing to a table store.

Store layout (one folder or catalog table each): the staging copies
``notice``, ``inspection`` and ``company``; ``risk_analysis``; the
append-only ``training_example`` (partitioned by ``run_label``, so a
replayed run rewrites its own partition instead of appending twice); and
the append-only ``run_history``.
"""

from __future__ import annotations

import datetime as dt
import traceback
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import rules
from ..operators import analysis, dataset
from ..operators.skew import SkewConfig
from ..sources.stores import ParquetStore
from ..sources.tables import RecallSources
from .ids import with_dense_ids

SOURCE_TABLES = ["notice", "inspection", "company"]
RUN_LABEL = "run_label"
DATASET = "training_example"
APPLIED = "applied_runs"
HISTORY = "run_history"
ANALYSIS = "risk_analysis"


def run_time(at: dt.datetime | None = None) -> dt.datetime:
    """A run time in whole seconds (now, when not given)."""
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return at.replace(microsecond=0)


def time_literal(at: dt.datetime):
    """``at`` as a wall-clock timestamp column, whatever the session zone."""
    return F.lit(at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def staged_sources(store) -> RecallSources:
    return RecallSources(
        notice=store.read("notice", schemas.NOTICE),
        inspection=store.read("inspection", schemas.INSPECTION),
        company=store.read("company", schemas.COMPANY))


DATASET_SCHEMA = T.StructType(
    schemas.TRAINING_EXAMPLE.fields + [T.StructField(RUN_LABEL, T.StringType())])


def conform(df: DataFrame, schema, name: str) -> DataFrame:
    """``df`` with exactly ``schema``'s columns and types; a missing column
    is an error (a source that lost a column must not load silently)."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"source {name} lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stage_sources(src: RecallSources, store) -> DataFrame:
    """Write the three sources as staging tables, replacing old copies;
    report row counts read back from the written tables."""
    spark = src.notice.sparkSession
    tables = {name: conform(getattr(src, name), schemas.SCHEMAS[name], name) for name in SOURCE_TABLES}
    if hasattr(store, "publish"):  # all three or none
        store.publish(tables)
    else:
        for name, rows in tables.items():
            store.write(rows, name, mode="overwrite")
    return _row_counts(spark, {name: store.read(name) for name in SOURCE_TABLES})


def _row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of several tables, counted in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    rows = reduce(DataFrame.unionByName, parts).collect()
    return spark.createDataFrame([(r.table_name, r.row_count) for r in rows],
                                 "table_name string, row_count long")


def replicate_sources(source_store, target_store) -> DataFrame:
    """Recreate each staging table in the target with the source's schema
    and copy all rows; report source and target row counts."""
    spark = source_store.spark
    out = []
    for name in SOURCE_TABLES:
        src = source_store.read(name)
        target_store.create_empty(name, src.schema)
        target_store.write(src, name, mode="append")
        out.append((name, src.count(), target_store.read(name).count()))
    return spark.createDataFrame(out, "table_name string, source_rows long, target_rows long")


def _dataset_table(store) -> DataFrame:
    return store.read(DATASET, DATASET_SCHEMA).select(*[f.name for f in schemas.TRAINING_EXAMPLE.fields])


def ensure_tables(store, cfg: SkewConfig | None = None) -> DataFrame:
    """Create missing target tables: empty history and dataset tables, and
    the analysis rebuilt from the staging tables.  Present tables are left
    untouched.  Reports (table_name, existed, row_count afterwards)."""
    spark = store.spark
    report = []
    for name, schema in ((HISTORY, schemas.RUN_HISTORY), (DATASET, schemas.TRAINING_EXAMPLE)):
        existed = store.exists(name)
        if not existed:
            if name == DATASET:
                empty = spark.createDataFrame([], schema).withColumn(RUN_LABEL, F.lit(None).cast("string"))
                store.write(empty, name, mode="overwrite")
            else:
                store.create_empty(name, schema)
        report.append((name, existed))
    existed = store.exists(ANALYSIS)
    if not existed:
        store.write(analysis.risk_analysis(staged_sources(store), cfg), ANALYSIS, mode="overwrite")
    report.append((ANALYSIS, existed))
    counts = {r.table_name: r.row_count for r in _row_counts(spark, {
        name: (_dataset_table(store) if name == DATASET else store.read(name)) for name, _ in report
    }).collect()}
    return spark.createDataFrame([(name, ex, counts[name]) for name, ex in report],
                                 "table_name string, existed boolean, row_count long")


def _max_id(df: DataFrame) -> int:
    value = df.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def record_run(store, process: str, status: str, message: str | None,
               at: dt.datetime | None = None, once: bool = False) -> DataFrame:
    """Append one run outcome with id = 1 + the greatest id; return it.

    With ``once``, an identical outcome already recorded at the same time
    (a replayed run) is returned instead of being appended again.
    """
    spark = store.spark
    at = run_time(at)
    if once and store.exists(HISTORY):
        same = store.read(HISTORY, schemas.RUN_HISTORY).where(
            (F.col("process_name") == F.lit(process)) & (F.col("status") == F.lit(status))
            & (F.col("created_at") == time_literal(at))
            & F.col("error_message").eqNullSafe(F.lit(message).cast("string")))
        if same.limit(1).count():
            return same.limit(1)
    next_id = (_max_id(store.read(HISTORY, schemas.RUN_HISTORY)) if store.exists(HISTORY) else 0) + 1
    row = spark.createDataFrame([(next_id, process, status, message, at)], schemas.RUN_HISTORY)
    store.write(row, HISTORY, mode="append")
    return row


def record_runs(store, runs: list[tuple[str, str, str | None, dt.datetime]]) -> None:
    """Append several outcomes (process, status, message, time) in their order, in one write.

    Outcomes that are already recorded, of runs done again, are left out.
    """
    known = set()
    if store.exists(HISTORY):
        recorded = store.read(HISTORY, schemas.RUN_HISTORY)
        times = store.spark.createDataFrame([(at,) for at in sorted({r[3] for r in runs})], "created_at timestamp_ntz")
        known = {tuple(r) for r in recorded.join(F.broadcast(times), "created_at", "left_semi")
                 .select("process_name", "status", "error_message", "created_at").distinct().collect()}
    next_id = (_max_id(store.read(HISTORY, schemas.RUN_HISTORY)) if store.exists(HISTORY) else 0) + 1
    rows = [(next_id + i, *run) for i, run in enumerate(r for r in runs if r not in known)]
    if rows:
        store.write(store.spark.createDataFrame(rows, schemas.RUN_HISTORY), HISTORY, mode="append")


def stamp_examples(examples: DataFrame, at: dt.datetime, start_id: int) -> DataFrame:
    """Examples with dense ids from ``start_id`` and created/updated = ``at``."""
    with_ids = with_dense_ids(examples, start=start_id)
    ts = time_literal(at)
    return with_ids.select("id", "input_data", "output_text",
                           ts.alias("created_at"), ts.alias("updated_at"))


def append_dataset(store, examples: DataFrame, at: dt.datetime | None = None,
                   label: str | None = None) -> DataFrame:
    """Append this run's examples with ids above every existing id.

    The examples land in their own ``run_label`` partition.  A label counts as
    applied once table ``applied_runs`` lists it: applying it again then appends
    nothing, while a run that stopped before that has its partition replaced.
    Returns the rows of this label.
    """
    at = run_time(at)
    label = label or at.strftime("run-%Y%m%dT%H%M%S")
    mine = F.col(RUN_LABEL) == F.lit(label)
    start = 1
    if store.exists(DATASET):
        partition_dataset(store)
        current = store.read(DATASET, DATASET_SCHEMA)
        if store.exists(APPLIED) and store.read(APPLIED).where(mine).limit(1).count():
            return current.where(mine).drop(RUN_LABEL)
        start = _max_id(current.where(~mine)) + 1
    stamped = stamp_examples(examples, at, start).withColumn(RUN_LABEL, F.lit(label))
    if hasattr(store, "replace_partitions"):
        store.replace_partitions(stamped, DATASET, [RUN_LABEL])
    else:
        store.write(stamped, DATASET, mode="append", partition_by=[RUN_LABEL])
    store.write(store.spark.createDataFrame([(label,)], f"{RUN_LABEL} string"), APPLIED, mode="append")
    return store.read(DATASET, DATASET_SCHEMA).where(mine).drop(RUN_LABEL)


def append_runs(store, examples: DataFrame, runs: DataFrame, by: str) -> dict[str, int]:
    """Append the examples of several runs in one write, each as ``append_dataset`` would.

    runs: ``by``, the run's number; run_label; and created_at.  examples: the same number, input_data
    and output_text.  Ids rise with the number.  Returns the examples that each label now has.
    """
    labels = runs.select(RUN_LABEL)
    start = 1
    if store.exists(DATASET):
        partition_dataset(store)
        if store.exists(APPLIED):
            runs = runs.join(store.read(APPLIED), RUN_LABEL, "left_anti")
        others = store.read(DATASET, DATASET_SCHEMA).join(F.broadcast(runs.select(RUN_LABEL)), RUN_LABEL, "left_anti")
        start = _max_id(others) + 1
    ordered = examples.join(F.broadcast(runs), by).repartitionByRange(by, "input_data").sortWithinPartitions(by)
    numbered = with_dense_ids(ordered, start=start)
    stamped = numbered.select("id", "input_data", "output_text", "created_at", F.col("created_at").alias("updated_at"), RUN_LABEL)
    if not stamped.isEmpty():
        store.replace_partitions(stamped, DATASET, [RUN_LABEL])
    store.write(runs.select(RUN_LABEL), APPLIED, mode="append")
    if not store.exists(DATASET):
        return {}
    mine = store.read(DATASET, DATASET_SCHEMA).join(F.broadcast(labels), RUN_LABEL, "left_semi")
    return {r[RUN_LABEL]: r["count"] for r in mine.groupBy(RUN_LABEL).count().collect()}  # one row per run


def partition_dataset(store) -> None:
    """Give a dataset table without run labels the partitions that appends rely on."""
    plain = store.read(DATASET)
    if RUN_LABEL not in plain.columns:
        rows = plain.withColumn(RUN_LABEL, F.lit("seed")).checkpoint()
        store.write(rows, DATASET, mode="overwrite", partition_by=[RUN_LABEL])


def overwrite_dataset(store, examples: DataFrame, at: dt.datetime | None = None,
                      label: str = "overwrite") -> DataFrame:
    """Replace the dataset with this run's examples, ids 1..n."""
    at = run_time(at)
    stamped = stamp_examples(examples, at, 1).withColumn(RUN_LABEL, F.lit(label))
    # Materialised before the overwrite: the old table is never read while
    # it is being replaced.
    stamped = stamped.checkpoint()
    store.write(stamped, DATASET, mode="overwrite", partition_by=[RUN_LABEL])
    return _dataset_table(store)


def seed_store(store, tables: dict[str, DataFrame]) -> None:
    """Load existing history and dataset tables into a store that lacks them."""
    for name, df in tables.items():
        if store.exists(name):
            continue
        if name == DATASET:
            df = df.withColumn(RUN_LABEL, F.lit("seed"))
            store.write(df, name, mode="overwrite", partition_by=[RUN_LABEL])
        else:
            store.write(df, name, mode="overwrite")


def run_etl(src: RecallSources, store, at: dt.datetime | None = None,
            label: str | None = None, cfg: SkewConfig | None = None) -> DataFrame:
    """Stage, rebuild the analysis, append this run's examples, record the run.

    On failure nothing is appended to the dataset (the append is one write
    job), a failure row with the message is recorded and the error is
    raised again.  Replaying a run (same label and time) after a stop adds
    neither examples nor a second success row.  Returns the appended
    examples.
    """
    at = run_time(at)
    label = label or at.strftime("etl-%Y%m%dT%H%M%S")
    try:
        stage_sources(src, store)
        staged = staged_sources(store)
        store.write(analysis.risk_analysis(staged, cfg), ANALYSIS, mode="overwrite")
        examples = dataset.training_examples(dataset.dataset_candidates(staged, cfg))
        appended = append_dataset(store, examples, at, label)
    except Exception as exc:
        message = "".join(traceback.format_exception_only(type(exc), exc)).strip()
        record_run(store, rules.ETL_PROCESS, rules.STATUS_FAILURE, message, at)
        raise
    record_run(store, rules.ETL_PROCESS, rules.STATUS_SUCCESS, None, at, once=True)
    return appended


def new_store(spark: SparkSession, root: str) -> ParquetStore:
    return ParquetStore(spark, root)
