"""Skew-aware fan-out join of notices, inspections and companies.

A recall notice pairs with every inspection and every company under its
key, so a key holding a large share of one input produces a large share of
the output in a single task.  ``fanout_join`` counts rows per key first (partial
aggregates on the key columns only), picks the keys that make more than a fair
share of the output, and spreads each over several buckets: rows of the key's
largest input are hashed into the buckets and the rows of the two other inputs are
copied into every bucket.  All three inputs are then joined on ``(key..., salt)``,
so both joins share one hash partitioning and a bucket has about a fair share.
Fewer keys than there are shares can exceed one, so their list is always short.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
BUCKETS = "_buckets"
SIDE = "_side"
NUMBER = "_number"
HIT_INSPECTION = "_hit_i"
HIT_COMPANY = "_hit_c"


@dataclass(frozen=True)
class SkewConfig:
    """How finely the work of a join is dealt out.

    parts: a key is split if it makes more than one part in so many of all work; by
    default the session's number of shuffle partitions.
    """

    parts: int | None = None

    @staticmethod
    def from_session(spark) -> "SkewConfig":
        return SkewConfig()

    def parts_for(self, spark) -> int:
        return self.parts or int(spark.conf.get("spark.sql.shuffle.partitions"))


def key_counts(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rows per non-NULL key (aggregated map-side before the shuffle)."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def fanout_stats(notice: DataFrame, inspection: DataFrame, company: DataFrame,
                 keys: list[str]) -> DataFrame:
    """Per notice key: notice, inspection and company rows and output rows.

    Notice keys need a non-NULL first key column; the others may be NULL
    (such keys match nothing).
    """
    n = notice.where(F.col(keys[0]).isNotNull()).groupBy(*keys) \
        .agg(F.count(F.lit(1)).alias("notice_rows"))
    i = key_counts(inspection, keys, "inspections")
    c = key_counts(company, keys, "companies")
    stats = n.join(i, keys, "left").join(c, keys, "left") \
        .withColumn("inspections", F.coalesce("inspections", F.lit(0)).cast("long")) \
        .withColumn("companies", F.coalesce("companies", F.lit(0)).cast("long"))
    return stats.withColumn(
        "analysis_rows",
        F.col("notice_rows") * F.greatest(F.col("inspections"), F.lit(1))
        * F.greatest(F.col("companies"), F.lit(1)))


def hot_key_plan(stats: DataFrame, keys: list[str], parts: int) -> DataFrame:
    """Keys whose work exceeds a fair share, one part in ``parts`` of all work.

    Fewer than ``parts`` keys can exceed it, so the list is short at any size.
    Columns: keys, ``_buckets`` (2 to ``parts``, so that a bucket has at most a fair
    share) and ``_side`` ('n', 'i' or 'c'), the input whose rows are dealt to the
    buckets (the largest one).
    """
    work = F.col("analysis_rows") + F.col("notice_rows") + F.col("inspections") + F.col("companies")
    side = (F.when((F.col("inspections") >= F.col("notice_rows"))
                   & (F.col("inspections") >= F.col("companies")), F.lit("i"))
            .when(F.col("companies") >= F.col("notice_rows"), F.lit("c"))
            .otherwise(F.lit("n")))
    weighed = stats.select(*keys, "notice_rows", "inspections", "companies", work.cast("double").alias("_work"), side.alias(SIDE))
    total = weighed.agg(F.sum("_work").alias("_total"))
    rows = F.greatest("notice_rows", "inspections", "companies")
    return weighed.join(F.broadcast(total)).where(F.col("_work") * parts > F.col("_total")) \
        .select(*keys, F.least(F.ceil(F.col("_work") * parts / F.col("_total")), rows).cast("int").alias(BUCKETS), SIDE) \
        .where(F.col(BUCKETS) > 1)


def _salted(df: DataFrame, hot: DataFrame, keys: list[str], role: str,
            null_parts: int = 0, by_number: bool = False) -> DataFrame:
    """Attach ``_salt`` (copying rows of hot keys when ``role`` is not the
    key's dealt side)."""
    if by_number:  # equal rows part as well
        df = df.withColumn(NUMBER, F.monotonically_increasing_id())
    row_hash = F.col(NUMBER) if by_number else F.xxhash64(*[F.col(c) for c in df.columns])
    tagged = df.join(F.broadcast(hot), keys, "left")
    buckets = F.col(BUCKETS)
    one = F.array(F.lit(0))
    if null_parts:  # rows with a NULL key match nothing, so any bucket will do
        null_key = None
        for k in keys:
            c = F.col(k).isNull()
            null_key = c if null_key is None else null_key | c
        one = F.when(null_key, F.array(F.pmod(row_hash, F.lit(null_parts)).cast("int"))) \
            .otherwise(F.array(F.lit(0)))
    salts = (F.when(buckets.isNull(), one)
             .when(F.col(SIDE) == F.lit(role),
                   F.array(F.pmod(row_hash, buckets.cast("long")).cast("int")))
             .otherwise(F.sequence(F.lit(0), buckets - F.lit(1))))
    return tagged.withColumn(SALT, F.explode(salts)).drop(NUMBER)


def fanout_join(notice: DataFrame, inspection: DataFrame, company: DataFrame,
                keys: list[str], cfg: SkewConfig, inspection_how: str = "left",
                stats: DataFrame | None = None, stored_rows: bool = False) -> DataFrame:
    """``notice`` LEFT (or INNER) JOIN ``inspection`` LEFT JOIN ``company``.

    All three frames carry the join key columns ``keys`` under the same
    names; other column names must not collide.  NULL keys never match.
    Returns the notice columns, then the inspection and company payload
    columns (key columns of those two sides are not repeated).  With ``stored_rows``,
    all three are read from files without a shuffle, so that their rows have fixed numbers
    and are dealt to buckets by them; otherwise by content, which keeps equal rows together.
    """
    if stats is None:
        stats = fanout_stats(notice, inspection, company, keys)
    spark = notice.sparkSession
    parts = cfg.parts_for(spark)
    # The plan has fewer than ``parts`` rows, so it is gathered once and
    # shipped to every task as a literal table.
    plan = hot_key_plan(stats, keys, parts)
    hot = spark.createDataFrame(plan.collect(), plan.schema)

    n = _salted(notice, hot, keys, "n", null_parts=parts, by_number=stored_rows)
    i = _salted(inspection.withColumn(HIT_INSPECTION, F.lit(True)), hot, keys, "i", by_number=stored_rows) \
        .drop(BUCKETS, SIDE)
    c = _salted(company.withColumn(HIT_COMPANY, F.lit(True)), hot, keys, "c", by_number=stored_rows) \
        .drop(BUCKETS, SIDE)

    on = keys + [SALT]
    joined = n.join(i, on, inspection_how).join(c, on, "left")
    # A hashed side of a hot key may leave a bucket without rows; the notice
    # copies in that bucket then meet no row although the key has matches in
    # other buckets.  Those copies are not output rows.
    spurious = ((F.col(SIDE) == F.lit("i")) & F.col(HIT_INSPECTION).isNull()) | \
               ((F.col(SIDE) == F.lit("c")) & F.col(HIT_COMPANY).isNull())
    joined = joined.where(~F.coalesce(spurious, F.lit(False)))
    return joined.drop(SALT, BUCKETS, SIDE, HIT_INSPECTION, HIT_COMPANY)
