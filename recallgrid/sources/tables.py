"""Reading the recall tables from a folder of parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` with its declared schema.

    Declaring the schema avoids footer sampling on very wide folders and
    fixes the column types the jobs rely on; the scan still prunes columns
    and receives pushed-down filters.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = schemas.SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


@dataclass(frozen=True)
class RecallSources:
    """The three recall inputs of one analysis run."""

    notice: DataFrame
    inspection: DataFrame
    company: DataFrame


def read_sources(spark: SparkSession, folder: str) -> RecallSources:
    """The notice, inspection and company tables under ``folder``."""
    return RecallSources(
        notice=read_table(spark, folder, "notice"),
        inspection=read_table(spark, folder, "inspection"),
        company=read_table(spark, folder, "company"),
    )
