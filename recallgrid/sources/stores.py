"""Table stores: a folder of parquet tables or a catalog database.

A store is where staging copies, the analysis table, the training dataset
and the run history live.  Writes replace whole tables or append whole jobs;
nothing is updated in place.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class ParquetStore:
    """Tables kept as parquet folders below ``root``.

    A table is never overwritten in place.  Its new rows go to a folder of their own, and a
    small file in ``<root>/_current``, which appears in one step, then names the folder that
    each table is in.  So readers find either all old tables or all new ones, and a run that
    stops halfway changes nothing.  One writer at a time is assumed.  Replaced folders stay
    until ``remove_replaced`` is called.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: list[str] = []
        self._newest = 0

    def _files(self, path: str):
        """The file system of a path and the path, as the JVM sees them."""
        jvm_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return jvm_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm_path

    def _tables(self) -> tuple[int, dict[str, str]]:
        """The number of the newest list of tables, and each table's folder in it."""
        files, folder = self._files(f"{self.root}/_current")
        if not self._newest and files.exists(folder):
            names = [f.getPath().getName() for f in files.listStatus(folder)]
            self._newest = max((int(n.split(".")[0]) for n in names if n.endswith(".json")), default=0)
        # Lists are numbered without gaps, so newer ones of other writers follow the last known one.
        while files.exists(self._files(self._list(self._newest + 1))[1]):
            self._newest += 1
        if not self._newest:
            return 0, {}
        stream = files.open(self._files(self._list(self._newest))[1])
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return self._newest, json.loads(text)

    def _list(self, number: int) -> str:
        return f"{self.root}/_current/{number:012d}.json"

    def path(self, name: str) -> str:
        """The table's present folder; one of the table's own name if it was put there by other means."""
        folder = self._tables()[1].get(name, name)
        return f"{self.root}/{folder}"

    def exists(self, name: str) -> bool:
        files, path = self._files(self.path(name))
        return bool(files.exists(path))

    def read(self, name: str, schema=None) -> DataFrame:
        return self.read_staged(self.path(name), schema)

    def read_staged(self, path: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def stage(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write a table's new rows without showing them yet; returns their folder."""
        path = f"{self.root}/{name}-{uuid.uuid4().hex[:12]}"
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(path)
        self._made.append(path)
        return path

    def stage_versions(self, df: DataFrame, name: str, by: str) -> tuple[str, dict[str, str]]:
        """Write several versions of a table, told apart by column ``by``, without showing them yet.

        Returns the folder of all and, by value, that of each version with rows.
        """
        path = self.stage(df.hint("rebalance", F.col(by)), name, [by])
        files, folder = self._files(path)
        names = [f.getPath().getName() for f in files.listStatus(folder)]
        versions = {n.split("=", 1)[1]: f"{path}/{n}" for n in names if n.startswith(f"{by}=")}
        self._made += versions.values()
        return path, versions

    def switch(self, staged: dict[str, str]) -> None:
        """Make staged folders the present tables, all in one step."""
        number, tables = self._tables()
        tables |= {name: path[len(self.root) + 1:] for name, path in staged.items()}
        final = self._list(number + 1)
        files, draft = self._files(f"{final}.{uuid.uuid4().hex[:8]}.draft")
        stream = files.create(draft)
        try:
            stream.write(json.dumps(tables).encode())
        finally:
            stream.close()
        if not files.rename(draft, self._files(final)[1]):
            raise OSError(f"another writer has changed the tables of {self.root}")

    def publish(self, tables: dict[str, DataFrame]) -> None:
        """Replace several tables in one step; if one can't be written, none is replaced."""
        self.switch({name: self.stage(df, name) for name, df in tables.items()})

    def remove_replaced(self) -> None:
        """Delete folders that this object wrote and that are no table's present one."""
        current = [f"{self.root}/{folder}/" for folder in self._tables()[1].values()]
        for path in [p for p in self._made if not any(c.startswith(f"{p}/") for c in current)]:
            files, folder = self._files(path)
            files.delete(folder, True)
            self._made.remove(path)

    def write(self, df: DataFrame, name: str, mode: str = "overwrite",
              partition_by: list[str] | None = None) -> None:
        if mode == "append" and self.exists(name):
            writer = df.write.mode("append")
            (writer.partitionBy(*partition_by) if partition_by else writer).parquet(self.path(name))
        else:
            self.switch({name: self.stage(df, name, partition_by)})

    def replace_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        """Write the partitions that ``df`` has rows for, in one commit; others stay."""
        if not self.exists(name):
            self.write(df, name, partition_by=partition_by)
            return
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(*partition_by).parquet(self.path(name))

    def create_empty(self, name: str, schema) -> None:
        """Create an empty table with ``schema`` (schema-only files)."""
        self.write(self.spark.createDataFrame([], schema), name)

    def __repr__(self) -> str:
        return f"ParquetStore({self.root!r})"


class CatalogStore:
    """Tables in a catalog database, written with ``saveAsTable``."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def path(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str, schema=None) -> DataFrame:
        return self.spark.table(self.path(name))

    def write(self, df: DataFrame, name: str, mode: str = "overwrite",
              partition_by: list[str] | None = None) -> None:
        writer = df.write.mode(mode).format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if mode == "overwrite" or not self.exists(name):
            writer.saveAsTable(self.path(name))
        else:
            df.write.insertInto(self.path(name))

    def replace_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        """Write the partitions that ``df`` has rows for; others stay."""
        if self.exists(name):
            df.select(self.read(name).columns).write.option("partitionOverwriteMode", "dynamic") \
                .insertInto(self.path(name), overwrite=True)
        else:
            self.write(df, name, mode="overwrite", partition_by=partition_by)

    def create_empty(self, name: str, schema) -> None:
        self.spark.createDataFrame([], schema).write.mode("overwrite") \
            .format("parquet").saveAsTable(self.path(name))


def read_if_exists(store, name: str, schema=None) -> DataFrame | None:
    """The table, or None when the store does not hold it."""
    if not store.exists(name):
        return None
    try:
        return store.read(name, schema)
    except AnalysisException:
        return None


class JdbcStore:
    """Tables in a relational database reached over JDBC.

    Reads are split into ``partitions`` parallel range queries on a numeric
    column when one is configured for the table (``split_columns`` maps a
    table to ``(column, lower, upper)``); writes go out in batches from
    every task.  Text columns are created as unbounded text where the
    database allows it (``createTableColumnTypes``), so long values are not
    cut.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None,
                 partitions: int = 64, split_columns: dict | None = None,
                 batch_size: int = 10_000):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.partitions = partitions
        self.split_columns = dict(split_columns or {})
        self.batch_size = batch_size

    def path(self, name: str) -> str:
        return name

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.jdbc(self.url, f"(SELECT * FROM {name} WHERE 1 = 0) t",
                                 properties=self.properties).schema
            return True
        except AnalysisException:
            return False
        except Exception as exc:  # a missing table surfaces as a driver error
            if "exist" in str(exc).lower() or "not found" in str(exc).lower():
                return False
            raise

    def read(self, name: str, schema=None) -> DataFrame:
        split = self.split_columns.get(name)
        if split:
            column, lower, upper = split
            return self.spark.read.jdbc(self.url, name, column=column, lowerBound=lower,
                                        upperBound=upper, numPartitions=self.partitions,
                                        properties=self.properties)
        return self.spark.read.jdbc(self.url, name, properties=self.properties)

    def write(self, df: DataFrame, name: str, mode: str = "overwrite",
              partition_by: list[str] | None = None) -> None:
        props = dict(self.properties, batchsize=str(self.batch_size))
        df.write.jdbc(self.url, name, mode=mode, properties=props)

    def create_empty(self, name: str, schema) -> None:
        self.write(self.spark.createDataFrame([], schema), name, mode="overwrite")
