"""Runs of repeated words against a search through all periods."""

import hashlib
import random

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.brute import ODD_TEXTS, documents, spaced
from tidemark.llm import repeats
from tidemark.llm.words import SPACED, word_hashes, word_runs


def plain_runs(words):
    """Every stretch that keeps a period, for every period, without those that have a smaller one."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        at = q
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            start, length = at - q, end - at + q
            smaller = any(all(words[k] == words[k - p] for k in range(start + p, end)) for p in range(1, q))
            if end > at and length >= max(6, 4 * q) and not smaller:
                found.append((start, length, q))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(0, 50))]
    at = rng.randint(0, len(words))
    return words[:at] + words[: rng.randint(0, 7)] * rng.randint(0, 7) + words[at:]


def test_runs_equal_a_search_through_all_periods():
    rng = random.Random(5)
    for _ in range(1500):
        words = made_up_words(rng)
        assert repeats.runs_of(words) == plain_runs(words)


def test_regions_hold_all_runs_of_neighbouring_texts():
    rng = random.Random(6)
    for _ in range(300):
        texts = [made_up_words(rng) for _ in range(4)]
        words = next(word_runs(pa.array([" ".join(map(str, t)) for t in texts]), SPACED, lower=False))
        hashes, found = word_hashes(words), [[] for _ in texts]
        for a, b in repeats.repeating_regions(words, hashes):
            owner = int(words.text_of()[a])
            found[owner] += [(a + s - int(words.first[owner]), n, p) for s, n, p in repeats.runs_of(hashes[a:b].tolist())]
        assert found == [plain_runs(t) for t in texts]


def test_report_on_odd_texts(spark):
    texts = [*ODD_TEXTS, "A a A a A a", "x\ty\nx y  x y x y end", "é é é é é é\x0bé", "a b c a b c a b c a b c a b", "same same text"]
    rows = repeats.repetition_report(documents(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        words = spaced(text)
        runs = plain_runs(words) if len(words) < 1000 else [(0, 12000, 3)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert (row.n_runs, row.runs_sha256) == (len(runs), digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)))
        assert row.collapsed_sha256 == digest(kept)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        assert (row.start, row.length, row.period) == (best or (None,) * 3)
        assert row.exponent_milli == (1000 * best[1] // best[2] if best else None)


def test_empty_table(spark):
    assert repeats.repetition_report(documents(spark, ["a"]).where(F.lit(False))).count() == 0
