"""Statistics of whole texts that quality rules and classifiers read."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallgrid.llm.textarrays import Texts, counts_within, repeated, text_slices

REPEAT_WORDS = 5


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


SYMBOLS = _bytes("#*$%&|<>")
UPPER, DIGITS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("0123456789")
LETTERS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
STOPS, SHOUTS, COMMAS = _bytes(".!?"), _bytes("!?"), _bytes(",;:")

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_chars", "n_lines", "n_upper",
          "n_letters", "n_digits", "n_accented", "n_stops", "n_shouts", "n_commas", "n_distinct_words",
          "n_doubled_words", "n_long_words", "n_short_words", "n_common_words"]


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The COUNTS of every text; a null text counts as empty.

    n_dup_lines: lines with a word that equal an earlier line.  n_repeat_words:
    words in windows of REPEAT_WORDS words that occur twice or more in the text.
    n_doubled_words: words equal to the one before.  n_common_words: words that
    are among the text's repeated ones.
    """
    texts = Texts(column)
    raw, offsets, words = texts.raw, texts.offsets, texts.word_offsets
    character = (raw & 0xC0) != 0x80
    within = lambda table: counts_within(table[raw], offsets)
    out = {"n_words": np.diff(words), "word_chars": counts_within(character & texts.in_word, offsets),
           "n_symbols": within(SYMBOLS), "n_chars": counts_within(character, offsets)}

    hashes = texts.word_hashes()
    owner = np.repeat(np.arange(len(texts)), np.diff(words))
    starts, ends, line_owner = texts.lines()
    inside = np.zeros(len(raw) + 1, np.int64)
    np.cumsum(texts.in_word, out=inside[1:])
    with_word = inside[ends] > inside[starts]
    line = texts.span_hashes(starts, ends)[with_word]
    line_owner = line_owner[with_word]
    order = np.lexsort((line, line_owner))
    same = (line[order][1:] == line[order][:-1]) & (line_owner[order][1:] == line_owner[order][:-1])
    out["n_dup_lines"] = np.bincount(line_owner[order][1:][same], minlength=len(texts))
    out["n_lines"] = np.bincount(line_owner, minlength=len(texts))

    first, window, window_owner = texts.windows(hashes, REPEAT_WORDS)
    again = first[repeated(window_owner, window)]
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + REPEAT_WORDS, -1)
    out["n_repeat_words"] = counts_within(np.cumsum(edges[:-1]) > 0, words)

    out |= {"n_upper": within(UPPER), "n_letters": within(LETTERS), "n_digits": within(DIGITS),
            "n_accented": counts_within(raw >= 0xC0, offsets), "n_stops": within(STOPS),
            "n_shouts": within(SHOUTS), "n_commas": within(COMMAS)}
    doubled = np.zeros(len(hashes), bool)
    doubled[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    out["n_doubled_words"] = counts_within(doubled, words)
    common = repeated(owner, hashes)
    out["n_common_words"] = counts_within(common, words)
    # Distinct words: those that occur once, and one of each that repeats.
    keys = np.unique(np.stack([owner[common].astype(np.uint64), hashes[common]], 1), axis=0)[:, 0] \
        if common.any() else np.zeros(0, np.uint64)
    out["n_distinct_words"] = out["n_words"] - out["n_common_words"] + np.bincount(
        keys.astype(np.int64), minlength=len(texts))
    lengths = texts.word_ends - texts.word_starts
    out["n_long_words"] = counts_within(lengths > 15, words)
    out["n_short_words"] = counts_within(lengths <= 3, words)
    return {name: out[name] for name in COUNTS}


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        counts = text_counts(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(v.astype(np.int64)) for v in counts.values())], ["doc_id", *counts])


def document_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and the COUNTS of its whole text, one row per row of ``docs``."""
    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(_counted, ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS)]))
