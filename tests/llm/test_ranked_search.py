"""Ranked search against a plain scoring of every document."""

import math
from collections import Counter

import pytest

from tests.llm.brute import ODD_TEXTS, alphanumeric, documents
from tidemark.llm import queries, ranked_search


def plain_ranking(docs, items, best=50):
    """``(item, rank, doc, score)`` of every item, from all documents."""
    words = [(doc, Counter(alphanumeric(text))) for doc, text in docs]
    n_docs, total = sum(bool(c) for _, c in words), sum(c.total() for _, c in words)
    df = Counter(w for _, c in words for w in c)
    rows = []
    for item, text in items:
        weights = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) for w in set(alphanumeric(text)) if w in df}
        scores = []
        for doc, c in words:
            m = 50 + 50 * c.total() * n_docs // max(1, total)
            scores.append((-sum(weight * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w, weight in weights.items() if c[w]), doc))
        rows += [(item, k + 1, doc, -s) for k, (s, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:best])]
    return rows


@pytest.mark.parametrize("shard_documents, stretch, block", [(1 << 16, 4096, 128), (70, 16, 4)])
@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_ranking_equals_plain_scoring(spark, data_root, monkeypatch, name, shard_documents, stretch, block):
    folder = f"{data_root}/{name}"
    for setting, value in {"SHARD_DOCUMENTS": shard_documents, "STRETCH": stretch, "BLOCK": block}.items():
        monkeypatch.setattr(ranked_search, setting, value)
    read = lambda table: [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").collect()]
    expected = plain_ranking([r[:2] for r in read("documents")], read("benchmark"))
    assert sorted(tuple(r) for r in queries.benchmark_search(spark, folder).collect()) == sorted(expected)


def test_odd_rows_and_few_results(spark):
    texts = [*ODD_TEXTS, *["tie one"] * 7, "ONE two", "ünïcode"]
    items = [("q", "one ONE tie"), ("r", None), ("s", "absent"), (None, "ünïcode a"), ("t", ""), ("u", "same text two three")]
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, score int")
    rows = [tuple(r) for r in ranked_search.ranked(documents(spark, texts), asked, best=5).collect()]
    expected = plain_ranking(list(enumerate(texts)), items, 5)
    assert sorted(rows, key=str) == sorted(expected, key=str) and len(rows) > 10


def test_empty_tables(spark):
    docs, asked = documents(spark, ["a b", "b c"]), spark.createDataFrame([(1, "b a")], "item_id long, text string")
    assert ranked_search.ranked(docs.limit(0), asked).count() == 0
    assert ranked_search.ranked(docs, asked.limit(0)).count() == 0


def test_ids_that_repeat_or_are_missing(spark):
    docs = spark.createDataFrame([(None, "x y"), (3, "x y"), (3, "x y"), (1, "z")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "x"), (1, "y"), (1, "x")], "item_id long, text string")
    assert [(r["rank"], r.doc_id) for r in ranked_search.ranked(docs, asked).orderBy("rank").collect()] == [(1, 3), (2, 3), (3, None)]


def test_blocks_below_the_bound_stay_compressed(spark):
    """A frequent word can't lift its documents over those of a rare one, so most of its blocks are never read."""
    import numpy as np
    import zlib

    def postings(places, gain, weight):
        cut = range(0, len(places), 8)
        blocks = [zlib.compress(np.concatenate([np.diff(places[a : a + 8], prepend=0), np.full(len(places[a : a + 8]), gain)]).astype("<i4").tobytes()) for a in cut]
        ends = np.array([places[a : a + 8][-1] for a in cut])
        return ranked_search.Postings(weight, gain, ends, np.full(len(ends), gain), blocks)

    common, rare = postings(np.arange(100_000), 10, 1), postings(np.arange(0, 100_000, 1000), 10, 50)
    places, scores = ranked_search.best_of_shard([common, rare], 100_000, 3)
    assert places.tolist() == [0, 1000, 2000] and scores.tolist() == [510] * 3
    assert len(common.read) < len(common.blocks) / 10
