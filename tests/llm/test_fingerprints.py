"""Prefix hashes and fingerprints against plain comparison; all texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from recallgrid.llm import fingerprints as fp


def test_spans_and_extensions_equal_plain_comparison():
    rng = random.Random(1)
    text = "".join(rng.choices("abé\U0001F600", k=4000)) + "abab" * 700
    hashes = fp.PrefixHashes(np.array([ord(c) for c in text]))
    value = lambda i, j: int(hashes.span(np.array([i]), np.array([j]))[0])
    for _ in range(500):
        size = rng.randint(0, 8)
        i, j = (rng.randint(0, len(text) - size) for _ in range(2))
        assert (value(i, i + size) == value(j, j + size)) == (text[i:i + size] == text[j:j + size])
        most = len(text) - max(i, j)
        common = next((k for k in range(most) if text[i + k] != text[j + k]), most)
        assert hashes.common_extension(np.array([i]), np.array([j]), np.array([most])).tolist() == [common]
    exact = sum(ord(c) * pow(fp.BASE, k, fp.PRIME) for k, c in enumerate(text[:2500])) % fp.PRIME
    assert int(hashes.prefix(np.array([2500]))[0]) == exact


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]
    long = [" ".join(rng.choices(words, k=n)) for n in (5, 40, 400, 4000, 60_000)]
    return [*long, None, "", "a", "abc", "und " * 3000, "x" * 100_000, "\0\0\0", "日本語のテキスト" * 9]


def test_likeness_follows_what_texts_share(texts):
    rng = random.Random(3)
    for text in (t for t in texts if t and len(t) > 2):
        other = "".join(rng.choices("QRSTUVWXYZ ", k=len(text)))
        edited = text[:len(text) - len(text) // 3] + other[:len(text) // 3]
        same, near, far = fp.shared_parts(fp.fingerprints([text] * 3), fp.fingerprints([text, edited, other]))
        assert same == 1 and far < 0.05 and 0.5 < near <= 0.75


def test_a_passage_moved_elsewhere_still_counts(texts):
    passage = texts[3]
    moved = fp.shared_parts(fp.fingerprints([passage + "Z" * 3000]), fp.fingerprints(["Y" * 5001 + passage]))
    assert moved[0] > 0.75


def test_fingerprints_do_not_depend_on_neighbours(texts):
    together = fp.fingerprints(texts)
    assert together == [fp.fingerprints([t])[0] for t in texts]
    assert len({f for f in together}) == len({t or "" for t in texts})
    assert max(map(len, together)) <= 930


def test_columns(spark, texts):
    rows = [(i, t, t and t[: len(t) // 2] + "Z" + t[len(t) // 2:], "k") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:2], "id long, text string, changed string, fingerprint string").repartition(3)
    found = fp.fingerprint(docs, ["text", "changed"], {"near": ("text", "changed")}, {"common": ("text", "changed")}) \
        .withColumn("near_again", fp.likeness(F.col("text"), F.col("changed"))).collect()
    assert len(found) == len(rows) + 2
    for row in found:
        text = texts[row["id"]] or ""
        assert row["text"] == fp.fingerprints([text])[0] and row["fingerprint"] == "k"
        assert row["common"] == len(text) // 2
        assert 0 <= row["near"] <= 1 and row["near"] == row["near_again"]
    assert fp.fingerprint(docs.limit(0)).collect() == []
