"""Shards of near-equal size by sampled splitters, in DataFrame operations only.

Records are ordered by a key.  A sample of keys, drawn in proportion to record size, gives
quantiles that cut the keys into many ranges of about equal size.  Ranges that are still
overfull are subdivided by key, and a key that alone outweighs a range by id.  Consecutive
ranges then fill the shards, so that records of any other key share a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallgrid.session import scratch_path

LEVELS = 11
RANGES = 1 << LEVELS
#: Expected number of sampled keys; they are collected to choose the splitters.
SAMPLE = 16 * RANGES


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the RANGES - 1 sorted splitters are at most ``key``, by binary search."""
    known = F.array(*map(F.lit, splitters))
    halves = F.array(*(F.lit(1 << k) for k in reversed(range(LEVELS))))
    return F.aggregate(halves, F.lit(0), lambda at, half: F.when(F.element_at(known, at + half) <= key, at + half).otherwise(at))


def place_in_shards(rows: DataFrame, key: Column, size: Column, shards: int = 8, id_column: str = "doc_id",
                    carry: dict[str, Column] | None = None) -> DataFrame:
    """Put every row into one of ``shards`` shards of near-equal total size.

    key: a long by which rows are ordered and kept together; size: a positive long.  Returns
    one row per input row: doc_id, size, the ``carry`` columns, shard (from 0) and slot (its
    place in the shard, gapless from 0).  A null key or size counts as 0; a null id is an id;
    repeated rows get neighbouring slots.  The same rows give the same shards on every run.
    """
    spark = rows.sparkSession
    carry = carry or {}
    path = scratch_path(spark, "keys")
    rows.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(key, F.lit(0)).cast("long").alias("key"),
                F.coalesce(size, F.lit(0)).cast("long").alias("size"), *(c.alias(n) for n, c in carry.items())) \
        .write.parquet(path)
    keyed = spark.read.parquet(path)
    total = keyed.agg(F.sum("size")).first()[0] or 1

    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = sorted(r[0] for r in keyed.where(chance < F.col("size") * (SAMPLE / total)).select("key").collect())
    splitters = [sample[len(sample) * i // RANGES] for i in range(1, RANGES)] if sample else [0] * (RANGES - 1)
    ranged = keyed.withColumn("range", _range_of(F.col("key"), splitters))

    fair = max(1, total // RANGES)
    pieces = lambda size: F.ceil(F.sum(size) / F.lit(2 * fair)).cast("long")
    overfull = ranged.groupBy("range").agg(pieces("size").alias("pieces")).where("pieces > 1").select("range")
    keys = ranged.join(F.broadcast(overfull), "range").groupBy("range", "key").agg(F.sum("size").alias("key_size"))
    # Keys that outweigh a range are fewer than RANGES, and only their rows are dealt by id.
    heavy = keys.where(F.col("key_size") > fair).groupBy(F.col("key").alias("heavy")).agg(pieces("key_size").alias("heavy_pieces"))
    light = keys.where(F.col("key_size") <= fair).groupBy("range").agg(pieces("key_size").alias("light_pieces"))
    part = F.when(F.col("heavy").isNotNull(), 1 + F.pmod(F.xxhash64("doc_id"), F.col("heavy_pieces"))) \
        .otherwise(-F.pmod(F.xxhash64("key"), F.coalesce("light_pieces", F.lit(1))))
    cut = ranged.join(F.broadcast(light), "range", "left").join(F.broadcast(heavy), F.col("key") == F.col("heavy"), "left") \
        .withColumn("part", part).withColumn("heavy", F.coalesce("heavy", F.lit(0))).drop("heavy_pieces", "light_pieces")

    # At most about two cells for each range, so one task can add them up.
    cells = cut.groupBy("range", "heavy", "part").agg(F.sum("size").alias("cell_size"), F.count(F.lit(1)).alias("cell_rows"))
    ahead = Window.orderBy("range", "heavy", "part").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("cell_size").over(ahead), F.lit(0)) + F.col("cell_size") / 2
    cells = cells.withColumn("shard", F.least(F.floor(middle * shards / F.lit(total)), F.lit(shards - 1)).cast("int"))
    in_shard = Window.partitionBy("shard").orderBy("range", "heavy", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("first_slot", F.coalesce(F.sum("cell_rows").over(in_shard), F.lit(0))) \
        .select("range", "heavy", "part", "shard", "first_slot")
    nth = F.row_number().over(Window.partitionBy("range", "heavy", "part").orderBy("key", "doc_id", "size"))
    return cut.withColumn("nth", nth).join(F.broadcast(cells), ["range", "heavy", "part"]).select(
        "doc_id", "size", *carry, "shard", (F.col("first_slot") + F.col("nth") - 1).alias("slot"))
