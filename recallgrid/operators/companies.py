"""Businesses across recall notices: repeat offenders and the clusters of
notices they link."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.folding import fold_key
from ..session import checkpoint_root


def registration_no(col) -> F.Column:
    """Registration number with its dashes removed."""
    return F.regexp_replace(col, "-", "")


def _linked_rows(company: DataFrame) -> DataFrame:
    return company.where(F.col("doc_no").isNotNull() & F.col("bzenty_brno").isNotNull()) \
        .withColumn("reg_no", registration_no(F.col("bzenty_brno")))


def company_repeat_offenders(company: DataFrame) -> DataFrame:
    """Registration numbers seen on two or more notice keys.

    Name spellings are gathered with ``collect_set``, whose partial buffers
    hold only distinct names, so a number on a large share of rows still
    ships one small set per task.
    """
    rows = _linked_rows(company)
    return rows.groupBy("reg_no").agg(
        F.count_distinct(F.struct("doc_no", "doc_cycl")).alias("notices"),
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("bzenty_nm")).alias("names")) \
        .where(F.col("notices") >= 2)


def _node_label():
    return F.concat(F.col("doc_no"), F.lit("/"),
                    F.coalesce(F.col("doc_cycl").cast("string"), F.lit("NULL")))


def repeat_offender_components(company: DataFrame) -> DataFrame:
    """Connected sets of notices linked through shared registration numbers.

    Min-label propagation over the bipartite notice/registration graph: a
    number takes the least label of its notices, a notice the least label
    of its numbers, and then jumps to the label of its label (pointer
    jumping, so long chains settle in logarithmically many rounds).  Rounds
    repeat until no label changes.  No notice pairs are formed, so a number
    shared by very many notices costs one partial aggregate, not a quadratic
    edge list.  Each round's labels are checkpointed to the shared
    checkpoint folder, keeping lineage short and rounds restartable.
    """
    spark = company.sparkSession
    checkpoint_root(spark)
    rows = _linked_rows(company).withColumn("node", _node_label())
    nodes = rows.select("node", "doc_no", "doc_cycl").distinct()
    edges = rows.select("node", "reg_no").distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("comp")).checkpoint()
    while True:
        reg_min = edges.join(labels, "node").groupBy("reg_no").agg(F.min("comp").alias("rc"))
        node_min = edges.join(reg_min, "reg_no").groupBy("node").agg(F.min("rc").alias("nc"))
        stepped = labels.join(node_min, "node", "left").select(
            "node", F.col("comp").alias("old"),
            F.least(F.col("comp"), F.coalesce(F.col("nc"), F.col("comp"))).alias("comp"))
        parent = labels.select(F.col("node").alias("comp"), F.col("comp").alias("pc"))
        jumped = stepped.join(parent, "comp", "left").select(
            "node", "old", F.least(F.col("comp"), F.coalesce(F.col("pc"), F.col("comp"))).alias("comp"))
        updated = jumped.select("node", "comp", (F.col("comp") < F.col("old")).alias("_changed")) \
            .checkpoint()
        labels = updated.select("node", "comp")
        if updated.where(F.col("_changed")).limit(1).count() == 0:
            break
    sizes = labels.groupBy("comp").agg(F.count(F.lit(1)).alias("component_size"))
    return nodes.join(labels, "node").join(sizes, "comp") \
        .select("doc_no", "doc_cycl", F.col("comp").alias("component"), "component_size")


# Corporate designators that do not distinguish one business from another:
# "(주)" and "㈜" (stock company), "주식회사" (stock company, spelled out),
# "(유)" and "유한회사" (limited company).
CORPORATE_DESIGNATORS = ["(주)", "㈜", "주식회사", "(유)", "유한회사"]


def business_name_variants(company: DataFrame) -> DataFrame:
    """Businesses whose names differ only by case, accents, spaces or a
    corporate designator, with every spelling and registration number.

    Names are counted per exact spelling and number first, so the Python
    folding runs once per distinct spelling.  One row per normalised name
    with at least two spellings or two registration numbers.
    """
    pattern = "|".join(re.escape(d) for d in CORPORATE_DESIGNATORS)
    names = company.where(F.col("bzenty_nm").isNotNull()).groupBy(
        "bzenty_nm", registration_no(F.col("bzenty_brno")).alias("reg_no")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    stripped = F.trim(F.regexp_replace(F.col("bzenty_nm"), pattern, ""))
    keyed = names.withColumn("normalized_name", fold_key(stripped))
    out = keyed.groupBy("normalized_name").agg(
        F.array_sort(F.collect_set("bzenty_nm")).alias("spellings"),
        F.array_sort(F.collect_set("reg_no")).alias("reg_nos"),
        F.sum("_n").cast("long").alias("rows"))
    return out.where((F.size("spellings") >= 2) | (F.size("reg_nos") >= 2))
