"""Mixing sources to target weights by entropy balancing.

Of all ways to repeat or thin out documents so that every source meets its target, the
one closest in relative entropy to the corpus as it is gives the documents of source s
the rate exp(lambda_s).  The dual problem is convex, and separates by source, so Newton's
iterations run for all sources at once as column arithmetic on a table of totals.  Rates are
then rounded into whole copies, and one document per source is cut to meet the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallgrid.llm.links import BROADCAST_ROWS
from recallgrid.session import scratch_path

NEWTON_ROUNDS = 60
#: Documents of a source are ordered by a hash with so many first values; only those under
#: one value are ever sorted together.
BINS = 1 << 14
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weight: Column, most: float) -> DataFrame:
    """Add ``target`` to a table of (source, source_size, place).

    Targets share the total size by weight, but stop at ``most`` times the source's size;
    the excess is shared again by weight until no target is above.  That is one level c with
    target = min(most * size, c * weight), found by going through the sources in the order in
    which a rising level reaches their limits.
    """
    limits = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", F.col("source_size") * most)
    in_order = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    after = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    levels = limits.withColumn("level", level).withColumn("free", F.col("level") * F.col("weight") <= F.col("limit"))
    # The first free source's level holds for all: no later limit is reached.
    first_free = F.min(F.when(F.col("free"), F.struct(F.col("limit") / F.col("weight"), "place", "level"))).over(whole)
    free = F.struct(F.col("limit") / F.col("weight"), "place") >= F.struct(F.col("first.col1"), F.col("first.place"))
    levels = levels.withColumn("first", first_free)
    return levels.withColumn("target", F.when(free, F.least("limit", F.col("first.level") * F.col("weight")))
                             .otherwise(F.col("limit"))).drop("weight", "limit", "level", "free", "first")


def balanced_rate(size: Column, target: Column) -> Column:
    """exp(lambda) at the minimum of size * exp(lambda) - target * lambda, by Newton's method."""
    step = lambda x, _: x - 1 + (target / size) * F.exp(-x)
    start = F.greatest(F.log(target / size), F.lit(-700.0)) * 0.5
    solved = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_ROUNDS)), start, step)
    return F.when((size > 0) & (target > 0), F.exp(solved)).otherwise(0.0)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often the mix takes every document.

    Sources in code-point order, null last, weigh ``weights``, repeating.  Returns one row per
    input row: doc_id, source, size (words; null text: 0), source_size, target, rate, copies
    (whole ones) and extra_words (of one more copy, cut).  A source's copies and extra words
    meet its target to the word.  Repeated rows are mixed as separate documents; other columns
    are left out.  The same rows give the same result on every run.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "sizes")
    order = F.xxhash64(F.col(id_column).cast("long"), F.lit("mix"))
    docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(source_column).cast("string").alias("source"),
                F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                order.alias("turn"), F.pmod(order, F.lit(BINS)).alias("bin")).write.parquet(path)
    sized = spark.read.parquet(path)

    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = source_targets(totals, weight, most)
    sources = sources.withColumn("rate", balanced_rate(F.col("source_size"), F.col("target"))) \
        .withColumn("whole", F.floor(F.col("rate") + 1e-9).cast("long")) \
        .withColumn("left", F.greatest(F.round("target").cast("long") - F.col("whole") * F.col("source_size"), F.lit(0))) \
        .withColumnRenamed("source", "of").checkpoint()
    few = sources.count() <= BROADCAST_ROWS // 8
    with_source = lambda rows: rows.join(F.broadcast(sources) if few else sources, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    # One more copy for the documents whose turn comes before the rest of the target is met.
    by_bin = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = sized.groupBy("source", "bin").agg(F.sum("size").alias("in_bin")) \
        .withColumn("before_bin", F.coalesce(F.sum("in_bin").over(by_bin), F.lit(0)))
    last = with_source(bins).where("before_bin < left and left <= before_bin + in_bin") \
        .select(F.col("place").alias("of_place"), F.col("bin").alias("last_bin"), "before_bin").checkpoint()
    placed = with_source(sized).join(F.broadcast(last) if few else last, F.col("place") == F.col("of_place"), "left").drop("of_place")
    by_turn = Window.partitionBy("place").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    at_last = placed.where("bin = last_bin").withColumn(
        "before", F.col("before_bin") + F.coalesce(F.sum("size").over(by_turn), F.lit(0)))
    others = placed.where("last_bin is null or bin != last_bin").withColumn(
        "before", F.when(F.col("bin") < F.col("last_bin"), 0).otherwise(F.col("left")).cast("long"))
    extra = F.when((F.col("bin") < F.col("last_bin")), F.col("size")).otherwise(
        F.greatest(F.least("size", F.col("left") - F.col("before")), F.lit(0)))
    full = (F.col("size") > 0) & (extra == F.col("size"))
    return others.unionByName(at_last).select(
        "doc_id", "source", "size", "source_size", "target", "rate",
        (F.col("whole") + full.cast("long")).alias("copies"), F.when(full, 0).otherwise(extra).cast("long").alias("extra_words"))
