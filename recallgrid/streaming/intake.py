"""Landed files as a stream: each distinct file content taken once.

The landing table is read with the file stream source (new parquet files
of the landing folder become new micro-batches).  A streaming aggregate
keyed by content hash keeps, per content, its first landing and the number
of deliveries; the state lives in the checkpoint, so a restart resumes from
the saved progress and never counts a file twice.  No watermark is set:
late files are always accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

INTAKE_TABLE = "landing_intake"
INTAKE_COLUMNS = ["content_sha256", "file_id", "source_name", "uri", "landed_at", "deliveries"]


def read_landing_stream(spark: SparkSession, folder: str, table: str = "landed_file",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the ``<table>.parquet`` files under ``folder`` in arrival order."""
    reader = spark.readStream.schema(schemas.LANDED_FILE) \
        .option("pathGlobFilter", f"{table}*.parquet").option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def distinct_contents(landed: DataFrame) -> DataFrame:
    """Per content (a NULL hash makes each file its own content): its first
    landing (least landed_at, then least file_id) and delivery count."""
    own = F.when(F.col("content_sha256").isNull(), F.col("file_id"))
    first = F.min_by(F.struct("file_id", "source_name", "uri", "landed_at"),
                     F.struct(F.col("landed_at").isNull(), F.col("landed_at"), F.col("file_id")))
    return landed.groupBy(F.col("content_sha256"), own.alias("_own")).agg(
        first.alias("f"), F.count(F.lit(1)).alias("deliveries")) \
        .select("content_sha256", "f.file_id", "f.source_name", "f.uri", "f.landed_at", "deliveries")


def run_intake(spark: SparkSession, folder: str, store, checkpoint: str) -> DataFrame:
    """Process every landed file available now and return the intake table.

    Each micro-batch replaces the intake table with the complete aggregate,
    so replaying a batch after a failure writes the same rows again.
    """
    stream = distinct_contents(read_landing_stream(spark, folder))

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write(batch.select(*INTAKE_COLUMNS), INTAKE_TABLE, mode="overwrite")

    query = stream.writeStream.outputMode("complete") \
        .option("checkpointLocation", checkpoint) \
        .foreachBatch(write).trigger(availableNow=True).start()
    query.awaitTermination()
    if not store.exists(INTAKE_TABLE):
        store.write(spark.createDataFrame([], "content_sha256 string, file_id long, source_name string, "
                                              "uri string, landed_at timestamp_ntz, deliveries long"),
                    INTAKE_TABLE, mode="overwrite")
    return store.read(INTAKE_TABLE)
