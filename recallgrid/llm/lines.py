"""Fuzzy line deduplication across documents, in DataFrame operations only.

Lines are compared in lower case with letters and digits only.  Every run of a few words
has a hash, and lines are candidates if they share one of their KEYS least hashes: a changed,
added or missing word spoils only the runs that hold it, wherever it stands and however it
changes the line's length.  Candidates of about the same length, whose 64-bit SimHashes of
distinct words aren't as far apart as those of unlike lines, are compared letter by letter,
and linked if their edit similarity is high enough.  Of each group of linked lines, the first
occurrence in the corpus stays.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgrid.llm.links import BROADCAST_KEYS, BROADCAST_ROWS, linked_groups, only_ids, pair_ends, stored
from recallgrid.session import checkpoint_root, finished_shuffles_removed, stored_for_now

#: So many of a line's least hashes of word runs are its keys.
KEYS = 6
#: Runs have SHORT_RUN words in lines of up to LONG_LINE + 1 words, and one more in lines of at
#: least LONG_LINE; lines in between have both, so that one word more or less parts no pair.
SHORT_RUN, LONG_LINE = 3, 7
#: Lines whose words are longer than so many letters on average are in a script without spaces.
LONGEST_WORDS = 16
#: Unequal bits up to which two lines are worth comparing letter by letter; unlike lines have about 32.
NEAR_BITS = 22
#: Characters whose numbers are compared before whole lines are.
COUNTED = " abcdefghijklmnopqrstuvwxyz"


def normalized(text: Column) -> Column:
    """Text in lower case, with one space for whatever is no letter, digit or line end."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def line_words(line: Column) -> Column:
    """A normalised line's words; in scripts that put no spaces between words, its characters."""
    words = F.split(line, " ")
    spaceless = F.length(line) > F.size(words) * LONGEST_WORDS
    return F.when(spaceless, F.split(F.replace(line, F.lit(" ")), "")).otherwise(words)


def edits_in_place(a: Column, b: Column) -> Column:
    """Edits that turn line a into b word by word, the first into the first and so on.

    There may be a way with fewer edits, never one with more, so a small number settles
    that two lines are similar without a comparison of the whole lines.
    """
    def edits(x: Column, y: Column) -> Column:
        missing = F.length(F.coalesce(x, y)) + 1  # the word and its space
        return F.when(x == y, 0).otherwise(F.coalesce(F.levenshtein(x, y), missing))

    return F.aggregate(F.zip_with(F.split(a, " "), F.split(b, " "), edits), F.lit(0), lambda total, n: total + n)


def letter_counts(line: Column) -> Column:
    """How often a line has each of the COUNTED characters."""
    return F.array(*(F.length(line) - F.length(F.replace(line, F.lit(letter))) for letter in COUNTED))


def least_edits(a: Column, b: Column, counts_a: Column, counts_b: Column) -> Column:
    """Edits that lines a and b need at least: one edit changes two letter counts by one, or one count and the length."""
    apart = F.aggregate(F.zip_with(counts_a, counts_b, lambda x, y: x - y), F.struct(F.lit(0).alias("sizes"), F.lit(0).alias("sum")),
                        lambda t, d: F.struct((t["sizes"] + F.abs(d)).alias("sizes"), (t["sum"] + d).alias("sum")),
                        lambda t: t["sizes"] + F.abs(F.length(a) - F.length(b) - t["sum"]))
    return (apart + F.abs(F.length(a) - F.length(b))) / 2


def _majority_bits(hashes: Column, lane: int) -> Column:
    """Bit k is set if more than half of the hashes have it.

    A long holds 64 / lane counters, so ``lane`` sums count all bits.  With half the number
    of hashes taken from a counter's limit, its second highest bit shows the majority; it
    holds up to 2 ** (lane - 2) - 1 hashes.
    """
    ones = sum(1 << k for k in range(0, 64, lane))
    limit = (1 << (lane - 2)) - 1
    to_limit = (F.lit(limit) - F.floor(F.size(hashes) / 2)) * F.lit(ones)

    def bits(i: int) -> Column:
        counts = F.aggregate(hashes, F.lit(0).cast("long"),
                             lambda total, h: total + F.shiftrightunsigned(h, i).bitwiseAND(F.lit(ones)))
        majority = (counts + to_limit).bitwiseAND(F.lit(ones << (lane - 2)))
        return F.shiftleft(F.shiftrightunsigned(majority, lane - 2), i)

    return reduce(lambda a, b: a.bitwiseOR(b), (bits(i) for i in range(lane)))


def simhash(hashes: Column) -> Column:
    """SimHash of a line from the hashes of its distinct words, however many."""
    n = F.size(hashes)
    return F.when(n < 1 << 6, _majority_bits(hashes, 8)).when(n < 1 << 14, _majority_bits(hashes, 16)) \
        .otherwise(_majority_bits(hashes, 32))


def _run_keys(words: Column) -> Column:
    """The least hashes of runs of words; the line's start and end count as a word each."""
    ends = F.array(F.lit(0).cast("long"))
    hashes = F.concat(ends, F.transform(words, lambda word: F.xxhash64(word)), ends)
    none = F.array().cast("array<long>")

    def keys(h: Column) -> Column:
        n = F.size(h) - 2

        def least(run: int) -> Column:
            runs = F.transform(F.sequence(F.lit(0), n + 2 - run), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(run))))
            return F.slice(F.sort_array(F.array_distinct(runs)), 1, KEYS)

        return F.concat(F.when(n <= LONG_LINE + 1, least(SHORT_RUN)).otherwise(none),
                        F.when(n >= LONG_LINE, least(SHORT_RUN + 1)).otherwise(none))

    # As a variable, the hashes are computed once for the line, not again for every run.
    return F.get(F.transform(F.array(hashes), keys), F.lit(0))


def repeated_lines(docs: DataFrame, similarity: float = 0.9, min_words: int = 4) -> DataFrame:
    """Occurrences of lines to remove: (doc_id, line_nos), for documents with any.

    docs: doc_id and text.  See ``drop_repeated_lines``.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.where("doc_id is not null")
    lines = docs.select("doc_id", F.posexplode(F.split(normalized(F.col("text")), "\n")).alias("line_no", "line")) \
        .select("doc_id", "line_no", F.trim("line").alias("line"))
    hashes = F.transform(F.array_distinct(line_words(F.col("line"))), lambda word: F.xxhash64(word))
    sketched = lines.select("doc_id", "line_no", F.xxhash64("line").alias("node"), F.length("line").alias("length"),
                            hashes.alias("hashes"), "line").where(F.size("hashes") >= min_words) \
        .select("doc_id", "line_no", "node", "length", simhash(F.col("hashes")).alias("simhash"),
                _run_keys(line_words(F.col("line"))).alias("keys"))

    at = F.struct("doc_id", "line_no")
    # The wide sketches are kept once, by distinct line; every other occurrence is just a place.
    with stored_for_now(sketched, "sketched-lines") as wide:
        distinct = stored(wide.groupBy("node").agg(
            F.min("simhash").alias("simhash"), F.min("keys").alias("keys"), F.min("length").alias("length"), F.min(at).alias("first"),
            F.count(F.lit(1)).alias("n")), "distinct-lines")
        placed = stored(wide.select("doc_id", "line_no", "node"), "lines")

    def close(x: str, y: str) -> Column:
        lengths = F.least(f"{x}.length", f"{y}.length") >= F.greatest(f"{x}.length", f"{y}.length") * similarity
        return lengths & (F.bit_count(F.col(f"{x}.simhash").bitwiseXOR(F.col(f"{y}.simhash"))) <= NEAR_BITS)

    def texts(ids: DataFrame) -> DataFrame:
        # Only the lines in question are read again, each where it occurs first.
        wanted = only_ids(distinct, ids, "node").groupBy(F.col("first.doc_id").alias("doc_id")).agg(
            F.collect_list(F.struct("node", "first.line_no")).alias("wanted")).checkpoint()
        short = ids.count() <= BROADCAST_KEYS
        found = docs.join(F.broadcast(wanted) if short else wanted, "doc_id") \
            .select(F.split("text", "\n").alias("parts"), "wanted") \
            .select(F.inline(F.transform("wanted", lambda w: F.struct(
                w["node"].alias("node"), F.trim(normalized(F.get("parts", w["line_no"]))).alias("line"))))) \
            .where(F.xxhash64("line") == F.col("node")).dropDuplicates(["node"]) \
            .select("node", F.struct("line", letter_counts(F.col("line")).alias("letters")).alias("detail"))
        return stored(found, "compared-lines")

    def alike(x: Column, y: Column) -> Column:
        a, b = x["line"], y["line"]
        allowed = F.floor(F.greatest(F.length(a), F.length(b)) * F.lit(1 - similarity) + 1e-9).cast("int")
        return F.when(least_edits(a, b, x["letters"], y["letters"]) > allowed, False) \
            .when(edits_in_place(a, b) <= allowed, True).otherwise(F.call_function("levenshtein", a, b, allowed) >= 0)

    def confirm(pairs: DataFrame) -> DataFrame:
        found = texts(pair_ends(pairs, "node").checkpoint())
        # A few pairs are a small file, but much work: they are dealt to as many tasks as there may be.
        tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return pairs.repartition(tasks, "a", "b").join(found.select(F.col("node").alias("a"), F.col("detail").alias("detail_a")), "a") \
            .join(found.select(F.col("node").alias("b"), F.col("detail").alias("detail_b")), "b") \
            .where(alike(F.col("detail_a"), F.col("detail_b"))).select("a", "b")

    items = distinct.select("node", "keys", F.struct("simhash", "length").alias("signature"))
    groups = linked_groups(items, None, close, confirm, texts, alike)
    # Lines on their own need no label: only lines with a copy or a link go on.
    repeated = distinct.select("node", "first", "n").join(groups, "node", "left").where("n > 1 or component is not null") \
        .select("node", "first", F.coalesce("component", "node").alias("component")).checkpoint()
    firsts = repeated.groupBy("component").agg(F.min("first").alias("first"))
    nodes = repeated.select("node", "component").join(firsts, "component").select("node", "first").checkpoint()
    short = nodes.count() <= BROADCAST_KEYS
    return placed.join(F.broadcast(nodes) if short else nodes, "node").where(at != F.col("first")) \
        .groupBy("doc_id").agg(F.collect_set("line_no").alias("line_nos"))


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.9, min_words: int = 4,
                        id_column: str = "doc_id", text_column: str = "text",
                        carry: Sequence[str] = ()) -> DataFrame:
    """Remove lines that an earlier document, or an earlier line, already has.

    Lines of at least ``min_words`` distinct words are linked if at most 1 - ``similarity`` of the
    longer one's characters must be edited, both normalised; in scripts without spaces, each
    character counts as a word.  Linked lines form groups, and
    each group's first occurrence, by id and line, stays.  Returns doc_id, text without the
    others, n_lines, n_removed and emptied: whether no word is left of a text that had some.
    One row per input row; of the other columns, those named in ``carry`` are in the struct
    ``carried``, if any.  Null texts stay null; rows with a
    null id are neither changed nor compared; repeated rows count as one document.
    """
    carried = [F.struct(*carry).alias("carried")] if carry else []
    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), *carried)
    with finished_shuffles_removed(docs.sparkSession):
        removed = repeated_lines(chosen.select("doc_id", "text"), similarity, min_words).checkpoint()
    short = removed.select(F.sum(F.size("line_nos") + 4)).first()[0] or 0
    joined = chosen.join(F.broadcast(removed) if short <= 2 * BROADCAST_ROWS else removed, "doc_id", "left")
    lines = F.split("text", "\n")
    left = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("line_nos", i)), "\n")
    text = F.when(F.col("line_nos").isNull(), F.col("text")).otherwise(left)
    return joined.select("doc_id", text.alias("text"), F.size(lines).alias("n_lines"),
                         F.coalesce(F.size("line_nos"), F.lit(0)).alias("n_removed"),
                         (F.col("line_nos").isNotNull() & ~text.rlike(r"[^\x20\x09-\x0D]")).alias("emptied"),
                         *(["carried"] if carry else []))
