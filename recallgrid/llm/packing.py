"""Packing of tokenised documents into training sequences.

Documents keep their order: their tokens form one stream, and a sequence is a
window of it.  Windows may end after a document, after a sentence, or, where a
sentence is long, every HARD_CUT_STRIDE tokens.  A dynamic programme picks the
cuts with the least padding plus truncation penalties:

    best(j) = penalty(j) + min over i of best(i) + window - (p[j] - p[i])

where p are the possible cuts and p[j] - p[i] <= window.  The minimum over the
sliding range of i comes from a monotone queue, so each cut costs constant time.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallgrid.llm.textarrays import text_slices

HARD_CUT_STRIDE = 64
#: Of sentences that end within the same so many tokens, the first is considered.
CUT_GRID = 24
#: Cost of a cut inside a document, in tokens of padding.
SENTENCE_CUT, HARD_CUT = 4, 16
BLOCK_WINDOWS = 256

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


#: How byte-level BPE splits text into words before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Token ids of whole texts, exactly as the tokenizer file gives them.

    A plain byte-level BPE file, whose ids follow the order of its merges, is run
    by ``tiktoken``, which gives the same ids several times faster; ``tokenizers``
    runs any other file.  With ``plain_specials``, the strings of special tokens are
    ordinary text.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, before = spec["model"], spec.get("pre_tokenizer") or {}
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        vocabulary = {w: i for w, i in model["vocab"].items() if w not in special} \
            if isinstance(model.get("vocab"), dict) else {}
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model.get("merges", [])]
        plain = (model.get("type") == "BPE" and spec.get("normalizer") is None
                 and before.get("type") == "ByteLevel" and before.get("use_regex", True)
                 and not before.get("add_prefix_space")
                 and all(vocabulary.get(w) == 256 + i for i, w in enumerate(merged))
                 and not any(t.get("lstrip") or t.get("rstrip") or t.get("single_word")
                             for t in spec.get("added_tokens", [])))
        if plain:
            import tiktoken

            alphabet = byte_alphabet()
            fast = tiktoken.Encoding(path, pat_str=WORD_PATTERN, special_tokens=special, mergeable_ranks={
                bytes(alphabet[c] for c in w): i for w, i in vocabulary.items()})
            self.encode = lambda text: (fast.encode(text, allowed_special="all")
                                        if not plain_specials and any(s in text for s in special)
                                        else fast.encode_ordinary(text))
        else:
            from tokenizers import Tokenizer

            whole = Tokenizer.from_file(path)
            whole.encode_special_tokens = plain_specials
            vocabulary = whole.get_vocab()
            self.encode = lambda text: whole.encode(text, add_special_tokens=False).ids
        #: Tokens that end a sentence or a line (byte-level files write a newline as U+010A).
        self.ends_sentence = np.zeros(1 + max([0, *vocabulary.values(), *special.values()]), bool)
        self.ends_sentence[[i for w, i in vocabulary.items() if w[-1:] in {".", "!", "?", "\u010a"}]] = True


def possible_cuts(ends_sentence: np.ndarray, document_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window may end, from 0, and the penalty of each.

    ends_sentence marks the tokens of the stream that end a sentence;
    document_ends are the positions after each document.
    """
    n = len(ends_sentence)
    cost = np.full(n + 1, -1, np.int64)
    soft = np.flatnonzero(ends_sentence) + 1
    soft = soft[np.diff(soft // CUT_GRID, prepend=-1) > 0]
    edges = np.union1d(soft, np.concatenate([[0], document_ends, [n]])).astype(np.int64)
    gaps = np.diff(edges)
    inner = np.maximum(-(-gaps // HARD_CUT_STRIDE) - 1, 0)
    owner = np.repeat(np.arange(len(gaps)), inner)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(inner) - inner, inner) + 1
    cost[edges[owner] + nth * HARD_CUT_STRIDE] = HARD_CUT
    cost[soft] = SENTENCE_CUT
    cost[document_ends] = 0
    cost[[0, n]] = 0
    cuts = np.flatnonzero(cost >= 0)
    return cuts, cost[cuts]


def best_windows(cuts: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """The cuts of cheapest windows of at most ``window`` tokens, first and last included."""
    positions, costs = cuts.tolist(), penalties.tolist()
    best, previous = [0] * len(positions), [0] * len(positions)
    queue = deque([0])  # indices of rising best(i) + p[i]: the front is the cheapest start
    keys = [positions[0]] + [0] * (len(positions) - 1)
    for j in range(1, len(positions)):
        at = positions[j]
        while positions[queue[0]] < at - window:
            queue.popleft()
        i = queue[0]
        previous[j] = i
        best[j] = value = keys[i] + window - at + costs[j]
        keys[j] = key = value + at
        while queue and keys[queue[-1]] >= key:
            queue.pop()
        queue.append(j)
    out, j = [positions[-1]], len(positions) - 1
    while j:
        j = previous[j]
        out.append(positions[j])
    return out[::-1]


def _pack_partition(batches: Iterator[pa.RecordBatch], tokenizer: str, window: int,
                    end_id: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    encoder = Encoder(tokenizer)
    next_sequence = TaskContext.get().partitionId() << 33
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                        ("sequence_id", pa.int64()), ("offset", pa.int64())])
    # Pieces of documents that no sequence holds yet: id, tokens before, tokens, document's length.
    waiting: list[tuple] = []

    def packed(last: bool) -> pa.RecordBatch:
        """Sequences of what waits; the last one goes on waiting for more documents."""
        nonlocal waiting, next_sequence
        sizes = np.array([len(x[2]) for x in waiting], np.int64)
        ends = np.cumsum(sizes)
        stream = np.concatenate([x[2] for x in waiting])
        cuts, penalties = possible_cuts(encoder.ends_sentence[stream], ends)
        edges = best_windows(cuts, penalties, window)
        keep_from = len(stream) if last else edges[-2]
        rows, left, k = [], [], 0
        for a, b in zip(edges, edges[1:]):
            held = a >= keep_from
            at = a
            while at < b:
                doc_id, before, ids, total = waiting[k]
                begin = int(ends[k] - sizes[k])
                stop = min(b, int(ends[k]))
                part = (doc_id, before + at - begin, ids[at - begin:stop - begin], total)
                if held:
                    left.append(part)
                else:
                    rows.append((doc_id, part[1], stop - at, part[2].astype("<u4").tobytes(), total,
                                 next_sequence, at - a))
                k += stop == ends[k]
                at = stop
            next_sequence += not held
        waiting = left
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, schema.types)], schema=schema)

    held = 0
    for batch in text_slices(batches):
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = np.array([*encoder.encode(text or ""), end_id], np.uint32)
            waiting.append((doc_id, 0, ids, len(ids)))
            held += len(ids)
        if held > BLOCK_WINDOWS * window:
            yield packed(last=False)
            held = sum(len(x[2]) for x in waiting)
    if waiting:
        yield packed(last=True)


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack every document into sequences of at most ``window`` tokens.

    One row per piece of a document: its id, the document's tokens before the
    piece, the piece's length and token ids (little-endian unsigned 32-bit), the
    document's tokens, the sequence, and the piece's offset in it.  Each document
    ends in ``end_id``; a null or empty text has that token alone.  Rows that
    repeat are packed as often as they occur, a null id stays null, and other
    columns of ``docs`` are left out.

    Each input partition is packed by itself, in its own order and without a
    shuffle, holding a few hundred windows at a time.  A rerun task gives the same
    sequences if ``docs`` is read from files; store the result of a shuffle first.
    """
    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def run(batches):
        return _pack_partition(batches, tokenizer, window, end_id)

    return chosen.mapInArrow(run, PIECES)
