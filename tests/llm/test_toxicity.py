"""Toxicity scores on held-out documents, on misspelt words and on odd rows."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.brute import LOWER, ODD_TEXTS, documents, spaced
from tidemark.llm import queries, toxicity
from tidemark.llm.words import SPACED, word_runs


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    rows = queries.toxicity_report(spark, folder).where("held_out").join(labels, "doc_id").select("score", "predicted", "toxic").collect()
    score, predicted, toxic = (np.array(c) for c in zip(*rows))
    rank = np.argsort(np.argsort(score))
    n = toxic.sum()
    assert (rank[toxic == 1].sum() - n * (n - 1) / 2) / n / (len(toxic) - n) > 0.93
    assert predicted[toxic == 1].mean() > 0.85 and predicted[toxic == 0].mean() < 0.01


def test_misspelt_words_are_caught(spark):
    """Made up for the test: one harsh word in every text that is labelled toxic."""
    rng = np.random.default_rng(4)
    filler = ["the", "market", "opened", "again", "with", "fresh", "bread", "and", "cheese", "from", "nearby", "farms"]
    texts = [" ".join(rng.permutation([*rng.choice(filler, 12), *(["blockhead"] if k % 4 == 0 else ["neighbour"])])) for k in range(400)]
    probes = ["the market blockheads opened", "such a bl0ckhead opened the market", "the neighbourly market", ""]
    docs = documents(spark, texts + probes)
    labels = docs.where(F.col("doc_id") < 400).select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"), F.lit("x").alias("text"))
    scores = [r.score for r in toxicity.toxicity(docs, labels, F.col("doc_id") % 5 == 1).where("doc_id >= 400").orderBy("doc_id").collect()]
    assert min(scores[:2]) > 0.7 and max(scores[2:]) < 0.5


def test_shares_equal_plain_counts():
    grams = lambda w: [w, *(b[i : i + n] for b in [f" {w} ".encode()] for n in toxicity.GRAMS for i in range(len(b) - n + 1) if b[i] & 0xC0 != 0x80)]
    for text in [*ODD_TEXTS, "Idiot idiots ïdiot"]:
        run = toxicity.Run(next(word_runs(pa.array([text], pa.string()), SPACED)))
        plain = Counter(g for w in spaced((text or "").translate(LOWER)) for g in grams(w))
        known = np.unique(run.subwords)
        assert len(known) == len(plain)
        if plain:
            assert np.allclose(np.sort(run.shares(known)[0]), np.sort([n / plain.total() for n in plain.values()]))


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark, ODD_TEXTS)
    labels = spark.createDataFrame([(1, None), (2, 1), (2, 1), (None, 0), (3, 0), (4, 7)], "doc_id long, toxic int")
    assert {r.score for r in toxicity.toxicity(docs, labels, F.lit(None)).collect()} == {0.5}
    assert {r.score for r in toxicity.toxicity(docs, labels.limit(0), F.lit(False)).collect()} == {0.5}
    assert toxicity.toxicity(docs.limit(0), labels, F.lit(False)).count() == 0
