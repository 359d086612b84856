"""Corpus operators against plain Python on small invented rows.

All texts, pages and labels here are made up for the tests.
"""

from __future__ import annotations

import glob
import gzip
import os
import random
import re
import tempfile
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from recallgrid.llm import (classifier, langid, lines, links, minhash, mixing, nearest, packing, rules, sharding, textstats,
                            warc)
from recallgrid.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size int, kept string, shard int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def sentence(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Near copies of two texts, a hot source, odd texts, repeated rows and clashing column names."""
    rng = random.Random(4)
    texts = []
    for _ in range(2):
        words = sentence(rng, 120).split(" ")
        for _ in range(25):
            copy = list(words)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += ["\n".join(sentence(rng, 12) for _ in range(6)) for _ in range(40)]
    texts += [None, "", "  \n\t ", "one", "One two", "é ü　x \x85", "<|endoftext|> now", "12 34 !!", "x" * 50_000, "a b c d e " * 3_000]
    rows = [(i, t, "en" if i % 7 else None, None if i % 11 == 0 else f"s{i % 3}", 1, "k", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:] + rows[:1], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def rows(docs):
    return {r["doc_id"]: r for r in docs.collect()}


def shingles(text: str | None, size: int) -> set:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, rows, size, percent):
    sets = {i: shingles(r["text"], size) for i, r in rows.items()}
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    found = minhash.near_duplicates(docs, words=size, similarity=percent / 100).collect()
    assert len(found) == docs.count()
    for r in found:
        i = r["doc_id"]
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[i]), group[i], group[i] == i)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = packing.pack(docs.dropDuplicates(["doc_id"]), TOKENIZER, window=256).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for i, r in rows.items():
        parts = sorted(by_doc[i], key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in parts), "<u4").tolist()
        assert ids == [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1]
        assert [p["start"] for p in parts] == np.cumsum([0, *(p["length"] for p in parts)])[:-1].tolist()
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p["offset"])
        ends = np.cumsum([0, *(p["length"] for p in parts)])
        assert [p["offset"] for p in parts] == ends[:-1].tolist() and ends[-1] <= 256


def test_best_windows_are_the_cheapest():
    rng = np.random.default_rng(2)
    for _ in range(30):
        cuts = np.concatenate([[0], np.cumsum(rng.integers(1, 9, 12))])
        costs = np.concatenate([[0], rng.integers(0, 9, 11), [0]])
        best = {0: 0}
        for j in range(1, len(cuts)):
            best[j] = min(best[i] + 10 - (cuts[j] - cuts[i]) + costs[j] for i in range(j) if cuts[j] - cuts[i] <= 10)
        got = packing.best_windows(cuts, costs, 10)
        at = {int(c): int(k) for c, k in zip(cuts, costs)}
        assert sum(10 - (b - a) + at[b] for a, b in zip(got, got[1:])) == best[len(cuts) - 1]


def test_counts_equal_plain_python(docs, rows):
    for r in textstats.document_counts(docs).collect():
        text = rows[r["doc_id"]]["text"] or ""
        words, seen, repeats = WORD.findall(text), set(), 0
        for line in filter(WORD.search, text.split("\n")):
            repeats += line in seen
            seen.add(line)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"], r["n_distinct_words"]) == (
            len(words), sum(map(len, words)), repeats, len(covered), len(set(words)))


def test_rules_drop_junk_and_keep_clean(spark):
    rng = random.Random(1)
    clean = [" ".join(sentence(rng, 12) for _ in range(8)) for _ in range(200)]
    junk = [" ".join(w + "###" for w in t.split()) for t in clean[:10]] + [t.upper().replace(" ", "!! ") for t in clean[10:20]]
    found = rules.judge_quality(spark.createDataFrame(list(enumerate(clean + junk + [None])), "doc_id long, text string"))
    kept = {r["doc_id"] for r in found.where("kept").collect()}
    assert kept == set(range(200))


def test_classifier_on_held_out_rows(spark):
    rng = random.Random(3)
    texts = [" ".join(sentence(rng, 10) for _ in range(5)) for _ in range(400)]
    texts = [t if i % 4 else t.replace(" ", "$$ ") for i, t in enumerate(texts)]
    table = spark.createDataFrame([(i, t, int(i % 4 > 0)) for i, t in enumerate(texts)], "doc_id long, text string, label int")
    scores = classifier.score_quality(table, table, may_train=F.col("doc_id") < 200).where("doc_id >= 200").collect()
    assert all((r["score"] > 0.5) == (r["doc_id"] % 4 > 0) for r in scores)


def test_phrases_are_longest_matches():
    rng = random.Random(5)
    sample = bytes(rng.choices(b"abc", k=300))
    automaton = langid.Automaton(sample)
    for _ in range(100):
        text, phrases, now = bytes(rng.choices(b"abcd", k=40)), 0, b""
        for c in text:
            if now + bytes([c]) in sample:
                now += bytes([c])
            else:
                phrases, now = phrases + 1, bytes([c]) if bytes([c]) in sample else b""
        assert automaton.phrases(np.frombuffer(text, np.uint8)[None], np.array([len(text)]))[0] == phrases


def test_languages_on_held_out_rows(spark):
    rng = random.Random(6)
    table = spark.createDataFrame([(i, sentence(rng, 30, ("aeioubcd", "xyzwéüst")[i % 2]), ("p", "q")[i % 2]) for i in range(200)]
                                  + [(900, None, "p"), (901, "12 !", "q")], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in langid.identify_languages(table, F.col("doc_id") < 100).collect()}
    assert found.pop(900) == found.pop(901) == langid.UNDETERMINED
    assert found == {i: ("p", "q")[i % 2] for i in range(200)}


def test_a_rare_language_neither_wins_nor_loses_by_its_short_sample(spark):
    rng = random.Random(16)
    letters = {"p": "aeioubcdst", "q": "aeiouxyzwst", "rare": "aeioukmnrst"}
    rows = [(i, sentence(rng, 150, letters["pq"[i % 2]]), "pq"[i % 2]) for i in range(400)]
    rows += [(1000, sentence(rng, 60, letters["rare"]), "rare")]
    held_out = [(i, sentence(rng, 60, letters[name]), name) for i, name in enumerate(["p", "q", "rare"] * 40, 2000)]
    held_out += [(3000, held_out[0][1] * 300, "p"), (3001, "", "p")]
    table = spark.createDataFrame(rows + held_out + held_out[:5], "doc_id long, text string, lang string")
    found = langid.identify_languages(table, F.col("doc_id") < 2000).where("doc_id >= 2000").collect()
    assert len(found) == len(held_out) + 5
    right = {i: name for i, _, name in held_out} | {3001: langid.UNDETERMINED}
    assert sum(right[r["doc_id"]] == r["lang_pred"] for r in found) >= 0.95 * len(found)


def test_repeated_lines(spark):
    rng = random.Random(7)
    line, other = sentence(rng, 40), sentence(rng, 30)
    table = spark.createDataFrame([(1, f"{line}\nshort"), (2, f"{other}\n{line.upper()}\nshort"), (3, line + " !"), (4, None), (5, ""),
                                   (None, line)], "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["n_removed"], r["emptied"]) for r in lines.drop_repeated_lines(table).collect()}
    assert found == {1: (f"{line}\nshort", 0, False), 2: (f"{other}\nshort", 1, False), 3: ("", 1, True), 4: (None, 0, False),
                     5: ("", 0, False), None: (line, 0, False)}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_with_a_changed_word_are_repeats(spark):
    rng = random.Random(11)
    texts, near = [], set()
    for i in range(300):
        words = sentence(rng, rng.randint(5, 40)).lower().rstrip(".").split(" ")
        at = rng.randrange(len(words))
        changed = [[sentence(rng, 1).lower().rstrip(".")], [], [words[at], "ab"], [words[at] + "x"]][i % 4]
        line, copy = " ".join(words), " ".join(words[:at] + changed + words[at + 1:])
        texts += [line, copy]
        if edit_distance(line, copy) <= 0.1 * max(len(line), len(copy)):
            near.add(2 * i + 1)
    found = lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    removed = {r["doc_id"] for r in found.where("n_removed > 0").collect()}
    assert removed <= near and len(near) > 200
    assert len(removed) >= 0.99 * len(near), f"{len(removed)} of {len(near)}"


def test_pairs_of_a_crowded_key_are_compared_without_being_listed(spark, monkeypatch):
    monkeypatch.setattr(links, "PART_ITEMS", 8)
    # Two keys that all share, and links between every twentieth item.
    items = spark.range(1, 61).select(F.col("id").alias("node"), F.array(F.lit(7), F.lit(8), F.col("id") + 100).alias("keys"),
                                      F.col("id").alias("signature"))
    listed = []

    def confirm(pairs):
        listed.append(pairs.count())
        return pairs.where("a % 20 = b % 20")

    found = links.linked_groups(items, None, lambda x, y: F.col(x) != F.col(y), confirm,
                                lambda ids: ids.select("node", (F.col("node") % 20).alias("detail")), lambda x, y: x == y)
    assert {r["node"]: r["component"] for r in found.collect()} == {n: (n - 1) % 20 + 1 for n in range(1, 61)}
    assert sum(listed) <= 2 * 59


def test_least_edits_never_exceed_the_edit_distance(spark):
    rng = random.Random(13)
    pairs = [(sentence(rng, rng.randint(0, 9)).lower(), sentence(rng, rng.randint(1, 9), "abé漢").lower()) for _ in range(40)]
    pairs += [(a, a[:5] + "z" + a[7:]) for a, _ in pairs]
    least = lines.least_edits(F.col("a"), F.col("b"), lines.letter_counts(F.col("a")), lines.letter_counts(F.col("b")))
    found = spark.createDataFrame(pairs, "a string, b string").select("a", "b", least.alias("least")).collect()
    assert all(r["least"] <= edit_distance(r["a"], r["b"]) for r in found)
    assert sum(r["least"] > 0 for r in found) > 60


def test_repeated_lines_leave_no_spent_files(spark):
    rng = random.Random(8)
    table = spark.createDataFrame([(i, "\n".join(sentence(rng, 9) for _ in range(4))) for i in range(60)], "doc_id long, text string")
    shuffles = lambda: set(glob.glob(f"{spark.conf.get('spark.local.dir', tempfile.gettempdir())}/blockmgr-*/*/shuffle_*.data"))
    stored = lambda: set(glob.glob(f"{checkpoint_root(spark)}/*lines-*"))
    files, folders = shuffles(), stored()
    lines.drop_repeated_lines(table).collect()
    # Only the last, short queries may leave shuffles behind; finished ones are removed in the background.
    for _ in range(100):
        left = {path.rsplit("/", 1)[1].split("_")[1] for path in shuffles() - files}
        if len(left) <= 3:
            break
        time.sleep(0.1)
    assert len(left) <= 3
    # The sketch of a line is kept once, not again for each place.
    wide = [path for path in stored() - folders if "keys" in spark.read.parquet(path).columns]
    assert [os.path.basename(path).rsplit("-", 1)[0] for path in wide] == ["distinct-lines"]


def test_repeated_lines_without_spaces_and_in_very_long_texts(spark):
    rng = random.Random(12)
    han = "".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(60))
    long = sentence(rng, 9000)
    inserted = long.replace(" ", " added ", 3)
    table = spark.createDataFrame([(1, han, 0), (2, f"{han[:30]}{han[31:]}", 0), (3, han[::-1], 0), (4, long, 0), (4, long, 0), (5, inserted, 0)],
                                  "doc_id long, text string, line_no int")
    found = sorted((r["doc_id"], r["n_removed"]) for r in lines.drop_repeated_lines(table).collect())
    assert found == [(1, 0), (2, 1), (3, 0), (4, 0), (4, 0), (5, 1)]


def test_mix_meets_targets(docs, rows):
    mixed = mixing.mix_sources(docs).collect()
    taken, targets, sizes = Counter(), {}, Counter()
    for r in mixed:
        assert r["size"] == len(WORD.findall(rows[r["doc_id"]]["text"] or ""))
        words = r["copies"] * r["size"] + r["extra_words"]
        assert words <= 3 * r["size"]
        taken[r["source"]] += words
        sizes[r["source"]] += r["size"]
        targets[r["source"]] = r["target"]
    assert len(mixed) == docs.count()
    assert all(abs(taken[s] - t) <= 1 and t <= 3 * sizes[s] + 1e-6 for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(8)
    table = spark.createDataFrame([(i, "hot" if i % 3 == 0 else sentence(rng, 5)) for i in range(3000)], "doc_id long, text string")
    found = sharding.place_in_shards(table, F.xxhash64("text"), F.octet_length("text") + 1).collect()
    slots, sizes = {}, Counter()
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 8
    assert max(sizes.values()) < 1.02 * min(sizes.values())


def test_only_a_heavy_text_is_parted_between_shards(spark):
    texts = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("text "), (F.col("id") % 20_011).cast("string")))
    table = spark.range(80_000).select(F.col("id").alias("doc_id"), texts.alias("text")).unionByName(
        spark.createDataFrame([(80_000, None), (80_001, None), (None, "hot"), (7, "text 7"), (7, "text 7")], "doc_id long, text string"))
    found = sharding.place_in_shards(table, F.xxhash64("text"), F.coalesce(F.octet_length("text"), F.lit(0)) + 1,
                                     carry={"text": F.col("text")})
    parted = found.groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1").collect()
    assert [r["text"] for r in parted] in ([], ["hot"])
    shards = found.groupBy("shard").agg(F.count("*").alias("rows"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last"),
                                        F.sum("size").alias("size")).collect()
    assert len(shards) == 8 and sum(r["rows"] for r in shards) == 80_005
    assert all(r["rows"] == r["slots"] == r["last"] + 1 for r in shards)
    assert max(r["size"] for r in shards) < 1.02 * min(r["size"] for r in shards)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(9)
    points = rng.normal(size=(3000, 8))
    points[:900] = points[0]  # one vector is very common
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + [(-1, None), (-2, [0.0] * 8), (-3, [float("nan")] * 8)],
                                  "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(table, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for q in range(0, 3000, 100):
        d = np.sqrt(((points - points[q]) ** 2).sum(1))
        d[q] = np.inf
        want = np.lexsort((np.arange(3000), d))[:10]
        got = [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])]
        assert len(got) == 10
        hits += len(set(got) & set(want.tolist()))
    assert hits >= 0.9 * 300


def test_nearest_vectors_of_a_large_table_are_exact(spark):
    """Vectors without clusters: neighbours lie in far more lists than the nearest few."""
    points = np.random.default_rng(10).normal(size=(40_000, 32))
    points /= np.sqrt((points ** 2).sum(1))[:, None]
    table = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(points)), "embedding": list(points)}))
    found = {}
    for r in nearest.nearest_vectors(table, F.col("vec_id") % 400 == 0).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    for q in range(0, len(points), 400):
        d = ((points - points[q]) ** 2).sum(1)
        d[q] = np.inf
        assert found[q] == dict(enumerate(np.argsort(d)[:10].tolist(), 1))


def test_archives_round_trip(spark):
    pages = [(1, "http://a b\r\nc/%20", "x" * 200), (2, None, "x" * 200), (3, "u", None), (4, "u", ""), (5, 'it\'s "q" 한', "é\r\n\r\nWARC/1.1")]
    found = warc.archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r["record_id"]: r for r in found.collect()}
    for i, url, html in pages:
        r = got[f"<urn:page:{i}>"]
        assert r["target_uri"] == url and r["record_type"] == ("revisit" if i == 2 else "response")
        assert i == 2 or bytes(r["payload"]) == (html or "").encode()
    assert [r["refers_to"] for r in found.where("record_type = 'revisit'").collect()] == ["<urn:page:1>"]


def test_archives_of_other_tools(spark, tmp_path):
    # Made up for the test: headers in lower case or without a space, an address with %20, other headers and types.
    first = b"WARC/1.0\r\nWARC-Type:response\r\nwarc-target-uri: http://x/a%20b\r\nVia: me\r\ncontent-length:5\r\n\r\nab\r\nc\r\n\r\n"
    second = b"WARC/1.1\r\nWARC-Type: metadata\r\nContent-Length: 70000\r\n\r\n" + b"m" * 70_000 + b"\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(first + second + first)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(first) + gzip.compress(second) + gzip.compress(first))
    found = warc.read_archives(spark, f"file://{tmp_path}")
    assert Counter((r["record_type"], r["target_uri"], len(r["payload"])) for r in found.collect()) == {
        ("response", "http://x/a%20b", 5): 4, ("metadata", None, 70_000): 2}
    assert [bytes(r["payload"]) for r in found.where("record_type = 'response'").collect()] == [b"ab\r\nc"] * 4
    assert warc.read_archives(spark, f"file://{tmp_path}", payload=False).where("payload is null").count() == 6


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    results = [minhash.near_duplicates(none), rules.judge_quality(none), lines.drop_repeated_lines(none), mixing.mix_sources(none),
               langid.identify_languages(none, F.lit(True)), sharding.place_in_shards(none, F.col("doc_id"), F.col("size")),
               classifier.score_quality(none, none.selectExpr("doc_id", "size as label"), F.lit(True)),
               nearest.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
               warc.archived_pages(spark.createDataFrame([], "page_id long, url string, html string"))]
    if os.path.exists(TOKENIZER):
        results.append(packing.pack(none, TOKENIZER))
    assert [r.count() for r in results] == [0] * len(results)
