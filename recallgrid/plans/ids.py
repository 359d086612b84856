"""Distributed assignment of dense, increasing row ids.

A global ``row_number()`` would pull every row through one task.  Instead
the rows are checkpointed (so a lost executor can never change how many
rows a partition holds), counted per partition (one small row per partition
reaches the driver), and numbered by the partition's offset plus the row's
position within its partition.  Ids are dense; their order among rows is
arbitrary.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 1 << 33


def with_dense_ids(df: DataFrame, start: int = 1, id_col: str = "id") -> DataFrame:
    """``df`` with ``id_col`` = start, start+1, ... (one per row, no gaps)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    fixed = df.withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_pos", F.monotonically_increasing_id()).checkpoint()
    counts = {r["_pid"]: r["_n"] for r in
              fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()}
    pids = sorted(counts)
    offsets = [0] + list(accumulate(counts[p] for p in pids))[:-1]
    if not pids:
        return fixed.drop("_pid", "_pos").withColumn(id_col, F.lit(None).cast("long"))
    offset_df = spark.createDataFrame(list(zip(pids, offsets)), "_pid int, _off long")
    # One row per partition: a bounded table, broadcast to every task.
    local_pos = F.col("_pos") - F.col("_pid").cast("long") * F.lit(_PARTITION_SHIFT)
    out = fixed.join(F.broadcast(offset_df), "_pid").withColumn(
        id_col, F.lit(start).cast("long") + F.col("_off") + local_pos)
    return out.drop("_pid", "_pos", "_off")
