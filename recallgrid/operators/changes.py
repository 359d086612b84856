"""What changed between two published versions of the recall list.

Versions are compared as sets of rows under each notice key, so the order of rows and columns
and repeated rows make no difference, and no notice's rows are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["cycle_id", "doc_no", "doc_cycl"]


def compared_versions(versions: DataFrame) -> DataFrame:
    """Pairs of versions that follow each other: (cycle_id, earlier, columns that both have).

    versions: one row per version with cycle_id and its columns.
    """
    order = Window.orderBy("cycle_id")  # one small row per version
    return versions.select("cycle_id", F.lag("cycle_id").over(order).alias("earlier"),
                           F.array_intersect("columns", F.lag("columns").over(order)).alias("shared")) \
        .where("earlier is not null")


def notice_changes(rows: DataFrame, versions: DataFrame, columns: list[str]) -> DataFrame:
    """Notices added, changed or withdrawn by each version since the one before it.

    rows: cycle_id and cells, a map of column names to texts.  Returns cycle_id, doc_no, doc_cycl,
    change and changed_columns: for a changed notice, the columns whose sets of values differ.
    Rows without doc_no are skipped; a missing doc_cycl is a value of its own.
    """
    pairs = compared_versions(versions)
    sides = [pairs.select("cycle_id", F.col(of).alias("version"), "shared", F.lit(later).alias("later"))
             for of, later in (("cycle_id", True), ("earlier", False))]
    cell = lambda name: F.try_element_at("cells", F.lit(name))
    values = F.array(*(F.when(F.array_contains("shared", name), cell(name)) for name in columns))
    either = lambda condition: F.bool_or(condition)
    # One row per distinct row of a notice, with the versions that have it.
    distinct = rows.withColumnRenamed("cycle_id", "version").join(sides[0].unionByName(sides[1]), "version") \
        .select("cycle_id", cell("doc_no").alias("doc_no"), cell("doc_cycl").alias("doc_cycl"), values.alias("row"), "later") \
        .where("doc_no is not null").groupBy(*KEY, "row").agg(either(F.col("later")).alias("after"), either(~F.col("later")).alias("before"))
    notices = distinct.groupBy(*KEY).agg(either(F.col("after")).alias("after"), either(F.col("before")).alias("before"),
                                         either(F.col("after") != F.col("before")).alias("differs")).where("differs") \
        .select(*KEY, F.when(~F.col("before"), "added").when(~F.col("after"), "withdrawn").otherwise("changed").alias("change"))

    same_notice = [F.col(f"x.{c}").eqNullSafe(F.col(f"y.{c}")) for c in KEY]
    changed = distinct.alias("x").join(notices.where("change = 'changed'").alias("y"), same_notice, "left_semi")
    named = F.arrays_zip(F.array(*map(F.lit, columns)).alias("name"), F.col("row").alias("value"))
    by_value = changed.select(*KEY, "after", "before", F.inline(named)).groupBy(*KEY, "name", "value") \
        .agg(either(F.col("after")).alias("after"), either(F.col("before")).alias("before"))
    differing = by_value.where("after != before").groupBy(*KEY).agg(F.array_sort(F.collect_set("name")).alias("changed_columns"))
    return notices.alias("x").join(differing.alias("y"), same_notice, "left").select(
        *(f"x.{c}" for c in KEY), "change", F.coalesce("changed_columns", F.array().cast("array<string>")).alias("changed_columns"))
