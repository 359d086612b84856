"""Which tokens of two tokenizers end together, and how often each pair of ids does.

A byte-level tokenizer (A) and a piece tokenizer (B) cut the same bytes in different
places.  Where a token of A and one of B end at the same byte, the two are linked, and the
text is cut: between two cuts lies a group of tokens that cover the same bytes.  Counted
over a corpus, the links say which id of one vocabulary stands for which of the other, for
instance to start a new vocabulary's embeddings from those of an old one.

All documents of a slice are merged in lockstep: one state vector holds a pointer into the
A tokens and one into the B tokens of every document, and each step moves all of them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgrid.llm.links import BROADCAST_KEYS, stored
from recallgrid.llm.packing import Encoder, byte_alphabet
from recallgrid.llm.textarrays import counts_within, text_slices

#: Longer documents are merged in stretches of so many bytes, each with its own pointers.
STRETCH = 1024

ALIGNED = pa.schema([
    ("row", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("groups", pa.string()),
    ("links", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])))])


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that end at the same byte: their places in ends_a and in ends_b, in order.

    ends_a and ends_b are the rising ends of all tokens of many documents, laid end to end;
    each range from one of ``starts`` to the next is merged by itself, all at the same time.
    """
    a, b = (np.searchsorted(ends, starts, "right") for ends in (ends_a, ends_b))
    stop_a, stop_b = np.append(a[1:], len(ends_a)), np.append(b[1:], len(ends_b))
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while True:
        going = (a < stop_a) & (b < stop_b)
        if not going.all():
            a, b, stop_a, stop_b = a[going], b[going], stop_a[going], stop_b[going]
        if not len(a):
            break
        x, y = ends_a[a], ends_b[b]
        together = x == y
        found_a.append(a[together])
        found_b.append(b[together])
        a, b = a + (x <= y), b + (y <= x)
    # Both rise together, so sorting each by itself keeps the pairs.
    return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))


def _decimals(count: int) -> np.ndarray:
    """The digits of 0 .. count - 1, one number a row, after zero bytes that fill it up."""
    powers = 10 ** np.arange(len(str(count)) - 1, -1, -1)
    numbers = np.arange(count)[:, None]
    return np.where((numbers >= powers) | (powers == 1), numbers // powers % 10 + ord("0"), 0).astype(np.uint8)


class Aligner:
    """Aligns slices of texts; holds both vocabularies."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str):
        import sentencepiece

        self.encode_a = Encoder(byte_tokenizer, plain_specials=True).encode
        self.encode_b = sentencepiece.SentencePieceProcessor(model_file=piece_tokenizer).encode
        with open(byte_tokenizer, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        alphabet = byte_alphabet()
        self.bytes_a = {i: bytes(alphabet[c] for c in w) for w, i in vocabulary.items() if all(c in alphabet for c in w)}
        pieces = sentencepiece.SentencePieceProcessor(model_file=piece_tokenizer)
        self.bytes_b = {}
        for i in range(pieces.get_piece_size()):
            piece = pieces.id_to_piece(i)
            byte = re.fullmatch("<0x([0-9A-F]{2})>", piece) if pieces.is_byte(i) else None
            self.bytes_b[i] = bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()
        self.lengths_a, self.lengths_b = (self._lengths(v) for v in (self.bytes_a, self.bytes_b))
        self.decimals = _decimals(max(len(self.lengths_a), len(self.lengths_b)))

    @staticmethod
    def _lengths(vocabulary: dict[int, bytes]) -> np.ndarray:
        out = np.zeros(max(vocabulary) + 1, np.int64)
        out[list(vocabulary)] = [len(v) for v in vocabulary.values()]
        return out

    def _tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids by A and by B, or none if their bytes aren't those of the text after a space."""
        if not text:
            return [], []
        data = (" " + text).encode()
        a, b = self.encode_a(" " + text), self.encode_b(text)
        same = all(b"".join([vocabulary[i] for i in ids]) == data
                   for vocabulary, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        return (a, b) if same else ([], [])

    def align(self, doc_ids: pa.Array, texts: pa.Array, first_row: int) -> pa.RecordBatch:
        n = len(texts)
        tokens = [self._tokens(t) for t in texts.to_pylist()]
        n_a, n_b = (np.array([len(pair[side]) for pair in tokens], np.int64) for side in (0, 1))
        a, b = (np.fromiter(chain.from_iterable(pair[side] for pair in tokens), np.int64) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        text_a, text_b = np.repeat(np.arange(n), n_a), np.repeat(np.arange(n), n_b)
        last_a = np.cumsum(n_a)[n_a > 0] - 1
        starts = np.concatenate([[0], ends_a[last_a]])
        stretches = -(-np.diff(starts) // STRETCH)
        nth = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        link_a, link_b = common_ends(ends_a, ends_b, np.repeat(starts[:-1], stretches) + nth * STRETCH)

        # Tokens in the order of the groups: those of A, then those of B.
        group_a = np.searchsorted(link_a, np.arange(len(a)))
        group_b = np.searchsorted(link_b, np.arange(len(b)))
        at_a = np.arange(len(a)) + np.concatenate([[0], link_b + 1])[group_a]
        at_b = np.arange(len(b)) + (link_a + 1)[group_b]
        shown = np.empty((len(a) + len(b), self.decimals.shape[1] + 1), np.uint8)
        shown[at_a, :-1], shown[at_b, :-1] = self.decimals[a], self.decimals[b]
        shown[:, -1] = ord(",")
        shown[at_a[link_a], -1], shown[at_b[link_b], -1] = ord("|"), ord(";")
        shown[at_b[np.cumsum(n_b)[n_b > 0] - 1], -1] = 0
        lengths = counts_within(shown.ravel() > 0, np.cumsum([0, *(n_a + n_b)]) * shown.shape[1])
        groups = pa.LargeStringArray.from_buffers(
            n, pa.py_buffer(np.cumsum([0, *lengths])), pa.py_buffer(shown[shown > 0])).cast(pa.string())

        # Distinct links of each text, with how often each occurs in it.
        width_a, width_b = int(a.max(initial=0)).bit_length(), int(b.max(initial=0)).bit_length()
        keys = (text_a[link_a] << (width_a + width_b)) | (a[link_a] << width_b) | b[link_b]
        keys, counts = np.unique(keys, return_counts=True)
        offsets = np.searchsorted(keys >> (width_a + width_b), np.arange(n + 1))
        link = pa.StructArray.from_arrays(
            [pa.array((keys >> width_b) & ((1 << width_a) - 1), pa.int32()), pa.array(keys & ((1 << width_b) - 1), pa.int32()),
             pa.array(counts, pa.int32())], fields=list(ALIGNED.field("links").type.value_type))
        return pa.RecordBatch.from_arrays([
            pa.array(first_row + np.arange(n)), doc_ids, pa.array(n_a), pa.array(n_b),
            pa.array(np.bincount(text_a[link_a], minlength=n).astype(np.int64)), groups,
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), link)], schema=ALIGNED)


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens of every text by both tokenizers, in groups that cover the same bytes.

    The byte-level tokenizer (a ``tokenizers`` file) gets the text after a space, as the
    piece tokenizer (a ``sentencepiece`` file) puts one there itself.  Strings of special
    tokens are plain text.  One row per input row, in place and without a shuffle: row (a
    number of its own), doc_id, n_a and n_b tokens, n_groups, groups and links.  ``groups``
    lists the ids of A and B per group, as in ``a1,a2|b1;a3|b2,b3``; ``links`` holds the pairs
    of ids that end together, with how often they do.  A text that is null, empty or not
    kept byte for byte by both tokenizers has no tokens.  Other columns are left out.
    """
    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        aligner, row = Aligner(byte_tokenizer, piece_tokenizer), TaskContext.get().partitionId() << 33
        for batch in text_slices(batches, max_bytes=1 << 20):
            yield aligner.align(batch.column("doc_id"), pc.cast(batch.column("text"), pa.large_string()), row)
            row += batch.num_rows

    return chosen.mapInArrow(run, "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, "
                                  "links array<struct<a: int, b: int, n: int>>")


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the corpus: (a, b, count, best).

    ``best`` marks the pairs of a B id with its highest count, ties included.
    """
    counts = stored(aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("count")), "links")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    return counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))


def score_links(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add to every row of ``aligned`` its n_links, how many of them are the best of their
    B id (n_best), and the sum of the links' counts in the corpus (count_sum).

    Both tables must be stored, as they are read several times.  Links whose count exceeds
    a BROADCAST_KEYS-th of all links, fewer than BROADCAST_KEYS pairs, are looked up in
    place; only links of rarer pairs, which no key can crowd, are shuffled.
    """
    total = pairs.agg(F.sum("count")).first()[0] or 0
    is_common = F.col("count") > total // BROADCAST_KEYS
    common = F.broadcast(pairs.where(is_common))
    links = aligned.select("row", F.inline("links"))

    def sums(found: DataFrame) -> DataFrame:
        n: Column = F.col("n").cast("long")
        return found.groupBy("row").agg(F.sum(n).alias("n_links"), F.sum(F.when(F.col("best"), n).otherwise(0)).alias("n_best"),
                                        F.sum(n * F.col("count")).alias("count_sum"))

    rare = links.join(common, ["a", "b"], "left_anti").join(pairs.where(~is_common), ["a", "b"])
    names = ("n_links", "n_best", "count_sum")
    both = sums(links.join(common, ["a", "b"])).unionByName(sums(rare)).groupBy("row").agg(*(F.sum(c).alias(c) for c in names))
    return aligned.join(both, "row", "left").select(
        *(c for c in aligned.columns if c != "links"), *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in names))
