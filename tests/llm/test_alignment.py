"""Token alignment against a plain merge in Python; all texts are made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from recallgrid.llm import alignment
from recallgrid.llm.links import stored

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
NAMES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def plain(aligner: alignment.Aligner, text: str | None) -> tuple[list, list, list]:
    """Ids by A and B and their groups, by sets of token ends."""
    a, b = (aligner.encode_a(" " + text), aligner.encode_b(text)) if text else ([], [])
    data = (" " + (text or "")).encode()
    if b"".join(aligner.bytes_a[i] for i in a) != data or b"".join(aligner.bytes_b[i] for i in b) != data:
        return [], [], []
    ends = []
    for ids, vocabulary in ((a, aligner.bytes_a), (b, aligner.bytes_b)):
        ends.append(np.cumsum([len(vocabulary[i]) for i in ids]).tolist())
    groups, low = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([i for i, e in zip(ids, side) if low < e <= cut] for ids, side in zip((a, b), ends)))
        low = cut
    return a, b, groups


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = "the of naïve 123 token, ization Straße 日本語 \U0001F600 x=1;\n\t  don't".split(" ")
    return [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(60)] + [
        None, "", " ", "a", "<|endoftext|> and <s> <0x41>", "written ▁ here", "q" * 30_000, "ab " * 5_000, "a\0b", "\r\n\r\n"]


def test_alignment_equals_plain_merge(spark, texts):
    rows = [(i, t, "k", 3) for i, t in enumerate(texts)] + [(0, texts[0], "again", 1), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string, n_a int").repartition(3)
    aligned = stored(alignment.align_tokens(docs, BYTES, PIECES), "aligned")
    pairs = stored(alignment.count_links(aligned), "pairs")
    found = alignment.score_links(aligned, pairs).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(r[0]) for r in rows)

    aligner = alignment.Aligner(BYTES, PIECES)
    known = {i: plain(aligner, t) for i, t in [*enumerate(texts), (None, "no id")]}
    links = Counter((g[0][-1], g[1][-1]) for i, *_ in rows for g in known[i][2])
    highest = {}
    for (_, b), n in links.items():
        highest[b] = max(highest.get(b, 0), n)
    assert {(r["a"], r["b"]): r["count"] for r in pairs.collect()} == links
    for row in found:
        a, b, groups = known[row["doc_id"]]
        own = [(g[0][-1], g[1][-1]) for g in groups]
        assert tuple(row[c] for c in NAMES) == (len(a), len(b), len(groups), len(own), sum(links[x] == highest[x[1]] for x in own),
                                                sum(links[x] for x in own))
        assert row["groups"] == ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
    assert sum(len(known[i][0]) == 0 for i in range(len(texts))) >= 3  # null, empty, and the sign that B takes for a space


def test_rare_pairs_are_joined_by_a_shuffle(spark, texts, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    aligned = stored(alignment.align_tokens(docs, BYTES, PIECES), "aligned")
    pairs = stored(alignment.count_links(aligned), "pairs")
    in_place = sorted(map(str, alignment.score_links(aligned, pairs).collect()))
    monkeypatch.setattr(alignment, "BROADCAST_KEYS", 20)
    assert sorted(map(str, alignment.score_links(aligned, pairs).collect())) == in_place


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = stored(alignment.align_tokens(docs, BYTES, PIECES), "aligned")
    assert alignment.score_links(aligned, stored(alignment.count_links(aligned), "pairs")).collect() == []
