"""Language identification by cross-parsing.

A text is cut into phrases, each the longest match anywhere in a language's sample;
the language whose sample needs the fewest phrases wins.  Every substring of a sample
is a path in its suffix automaton, so one walk over the text finds the phrases.  The
automata are tables over bytes, and thousands of text segments walk in step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallgrid.llm.textarrays import LOWER, Texts, text_slices

#: Of each language, so many texts are sampled, and together cut to so many bytes.
SAMPLE_TEXTS, SAMPLE_BYTES = 200, 24_000
SEGMENT = 256
#: Texts in other languages gain less from a longer sample than those in its own, on which the
#: gain is measured; with this power of it, short samples neither attract nor lose texts.
GAIN_POWER = 0.75
UNDETERMINED = "und"


def letters_only(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of UTF-8 texts with one space for each run of other ASCII characters."""
    low = LOWER[raw]
    # The capitals A-grave to Thorn are C3 80 to C3 9E; their small letters lie 32 higher.
    after_c3 = np.zeros(len(raw), bool)
    after_c3[1:] = raw[:-1] == 0xC3
    low = np.where(after_c3 & (raw >= 0x80) & (raw <= 0x9E), raw + 32, low)
    letter = (low >= 0x80) | ((low >= 97) & (low <= 122))
    low = np.where(letter, low, 32).astype(np.uint8)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    total = np.concatenate([[0], np.cumsum(keep)])
    return low[keep], total[offsets]


class Automaton:
    """The suffix automaton of a sample as one table: table[state * 256 + byte] is
    twice the next state, plus 1 where a phrase ends and the next begins."""

    def __init__(self, sample: bytes):
        moves: list[dict[int, int]] = [{}]
        link, length, last = [-1], [0], 0
        for c in sample:
            new = len(moves)
            moves.append({})
            length.append(length[last] + 1)
            link.append(0)
            p = last
            while p != -1 and c not in moves[p]:
                moves[p][c] = new
                p = link[p]
            if p != -1:
                q = moves[p][c]
                if length[q] == length[p] + 1:
                    link[new] = q
                else:
                    copy = len(moves)
                    moves.append(dict(moves[q]))
                    length.append(length[p] + 1)
                    link.append(link[q])
                    while p != -1 and moves[p].get(c) == q:
                        moves[p][c] = copy
                        p = link[p]
                    link[q] = link[new] = copy
            last = new
        # Bytes that the sample lacks share column 0, which always begins a new phrase.
        known = sorted(set(sample))
        self.column = np.zeros(256, np.int32)
        self.column[known] = np.arange(1, len(known) + 1)
        self.width = len(known) + 2  # the last column is for padding and changes nothing
        table = np.zeros((len(moves), self.width), np.int32)
        root = np.zeros(self.width, np.int32)
        for c, to in moves[0].items():
            root[self.column[c]] = to
        table[:] = 2 * root + 1
        for state, out in enumerate(moves):
            for c, to in out.items():
                table[state, self.column[c]] = 2 * to
        table[:, -1] = 2 * np.arange(len(moves))
        # States are stored as their row's start, so that a step is one look-up.
        self.table = ((table >> 1) * self.width * 2 + (table & 1)).astype(np.int32).ravel()

    def phrases(self, segments: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Phrases of each row of bytes; the rows are sorted from long to short."""
        state = np.zeros(len(segments), np.int32)
        count = np.zeros(len(segments), np.int32)
        columns = self.column[segments.T]
        for step, n in enumerate(np.searchsorted(-lengths, -np.arange(segments.shape[1]), "left")):
            if not n:
                break
            found = self.table[state[:n] + columns[step, :n]]
            count[:n] += found & 1
            state[:n] = found >> 1
        return count


def phrase_rates(texts: Texts, automata: list[Automaton]) -> np.ndarray:
    """Phrases per byte of each text, one column per automaton."""
    symbols, offsets = letters_only(texts.raw, texts.offsets)
    sizes = np.diff(offsets)
    parts = -(-sizes // SEGMENT)
    owner = np.repeat(np.arange(len(sizes)), parts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = offsets[owner] + nth * SEGMENT
    lengths = np.minimum(offsets[owner + 1] - starts, SEGMENT)
    order = np.argsort(-lengths, kind="stable")
    owner, starts, lengths = owner[order], starts[order], lengths[order]
    padded = np.concatenate([symbols, np.zeros(SEGMENT, np.uint8)])
    segments = np.lib.stride_tricks.sliding_window_view(padded, SEGMENT)[starts] if len(starts) \
        else np.zeros((0, SEGMENT), np.uint8)
    # Every segment begins one phrase.
    rates = [np.bincount(owner, a.phrases(segments, lengths) + 1, len(sizes)) / np.maximum(sizes, 1) for a in automata]
    return np.stack(rates, 1) if automata else np.zeros((len(sizes), 0))


def length_discounts(samples: list[bytes]) -> list[float]:
    """Factors that make rates over samples of unequal length comparable.

    A longer sample has longer matches.  How much that is worth is measured: the languages with
    more text than SAMPLE_BYTES parse the rest of it with their full sample and with one as
    short as the sample in question.  Without such a language, nothing is corrected.
    """
    rich = [(s[:SAMPLE_BYTES], s[SAMPLE_BYTES:][:SAMPLE_BYTES]) for s in samples if len(s) >= SAMPLE_BYTES + SEGMENT][:4]
    known = {}
    for size in sorted({len(s) for s in samples if len(s) < SAMPLE_BYTES}):
        gains = []
        for sample, rest in rich:
            segments = np.frombuffer(rest[:len(rest) // SEGMENT * SEGMENT], np.uint8).reshape(-1, SEGMENT)
            lengths = np.full(len(segments), SEGMENT)
            full, short = (len(segments) + Automaton(part).phrases(segments, lengths).sum() for part in (sample, sample[:size]))
            gains.append(full / short)
        known[size] = float(np.mean(gains)) ** GAIN_POWER if gains else 1.0
    return [known.get(len(s), 1.0) for s in samples]


def identify_languages(docs: DataFrame, may_train: Column, id_column: str = "doc_id", text_column: str = "text",
                       lang_column: str = "lang") -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred and score.

    may_train, over doc_id, says which rows with a language may be sampled: per language
    at most SAMPLE_TEXTS texts, the first by a hash of the id.  lang_pred is a sampled
    language, or ``und`` (score 0) if the text is null or has no letter, or if no row may be
    sampled.  score is from 0 to 1: how surely the best language beats the second.
    Repeated rows are predicted alike; other columns are left out.
    """
    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                         F.col(lang_column).cast("string").alias("lang"))
    known = chosen.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).where(may_train)
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = known.select("doc_id", "lang").withColumn("n", F.row_number().over(first)).where(F.col("n") <= SAMPLE_TEXTS)
    # Each text gives the sample a stretch from anywhere in it, so that many texts have a part in it.
    stretch = 4 * SAMPLE_BYTES // SAMPLE_TEXTS
    places = F.greatest(F.length("text") - stretch, F.lit(0)) + 1
    stretch = F.substring("text", (1 + F.pmod(F.xxhash64("doc_id", F.lit("place")), places)).cast("int"), F.lit(stretch))
    rows = known.join(F.broadcast(ids.select("doc_id", "lang")), ["doc_id", "lang"]).select(
        "lang", "doc_id", stretch.alias("text")).distinct().orderBy(
        "lang", F.xxhash64("doc_id"), "doc_id", "text").collect()
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["lang"], []).append(row["text"])
    languages, sampled = sorted(samples), []
    for name in languages:
        text = Texts(pa.array([" ".join(samples[name])]))
        sampled.append(letters_only(text.raw, text.offsets)[0].tobytes())
    discounts = np.array(length_discounts(sampled))
    sampled = [s[:SAMPLE_BYTES] for s in sampled]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [Automaton(s) for s in sampled]
        for batch in text_slices(batches):
            rates = phrase_rates(Texts(batch.column("text")), automata) * discounts
            letters = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\pL"), False)
            letters = letters.to_numpy(zero_copy_only=False) & bool(languages)
            best = rates.argmin(1) if languages else np.zeros(len(rates), int)
            ordered = np.sort(rates, 1)
            score = 1 - ordered[:, 0] / np.maximum(ordered[:, 1], 1e-9) if len(languages) > 1 else np.ones(len(rates))
            names = np.where(letters, np.array([*languages, UNDETERMINED], object)[best], UNDETERMINED)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0))],
                ["doc_id", "lang_pred", "score"])

    return chosen.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
