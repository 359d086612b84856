"""The corpus operators applied to whole tables of a folder.

Each function reads ``<folder>/<table>.parquet``, runs one operator with production
parameters and returns the columns that describe its result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallgrid.llm import (alignment, classifier, langid, lines, minhash, mixing, nearest, packing, rules, sharding,
                            warc)
from recallgrid.llm.links import stored


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: one row per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(_read(spark, folder, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return minhash.near_duplicates(_read(spark, folder, "documents"), words=3, similarity=0.85)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics and whether the weighed quality rules keep it."""
    judged = rules.judge_quality(_read(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "good")


def _remainder(divisor: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from four fifths of the labelled ones."""
    labels = _read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = classifier.score_quality(_read(spark, folder, "documents"), labels, may_train=_remainder(5) != 0)
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, learnt from two thirds of the documents."""
    found = langid.identify_languages(_read(spark, folder, "documents"), may_train=_remainder(3) != 1)
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that nearly equal an earlier one."""
    return lines.drop_repeated_lines(_read(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    mixed = mixing.mix_sources(_read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size") + F.col("extra_words")).alias("taken"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, with equal texts together."""
    text = F.coalesce("text", F.lit(""))
    placed = sharding.place_in_shards(_read(spark, folder, "documents"), key=F.xxhash64(text), size=F.octet_length(text) + 1,
                                      carry={"text_crc32": F.crc32(text)})
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back: one row per record."""
    found = warc.archived_pages(_read(spark, folder, "pages"))
    number = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1)
    stored = F.col("record_type") == "response"
    return found.select(
        F.expr("try_cast(regexp_extract(record_id, '(-?[0-9]+)>$', 1) as long)").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", F.when(~stored, number("refers_to").cast("long")).alias("refers_to"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest.nearest_vectors(_read(spark, folder, "embeddings"), is_query=F.col("vec_id") % 100 == 0)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are."""
    tokenizers = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = alignment.align_tokens(_read(spark, folder, "documents"), *tokenizers)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"), "aligned")
    scored = alignment.score_links(aligned, stored(alignment.count_links(aligned), "pairs"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
