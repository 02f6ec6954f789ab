"""Scoring texts for toxicity with subword embeddings and a linear softmax, trained together.

A word is the bag of its character n-grams and of itself. The subwords that
tell toxic from other texts each have a vector; a text is the mean over all its
subwords, and a linear softmax turns the mean into the probability of each
label. Words that were never seen, such as misspellings, are scored through
the n-grams that they share with known ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import saved
from tidemark.llm.words import SPACED, Words, mixed, word_hashes, word_runs

# Labelled texts that the model learns from, chosen by a hash of their ids.
MOST_TEXTS = 8192
# Lengths of the n-grams in bytes; the space before and after a word belongs to them.
GRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 20
# A subword has a vector if its share of toxic texts is this many standard errors from its share of the others.
LEAST_ERRORS = 5.0
LEAST_SEEN = 5
MOST_VECTORS = 2048
DIMENSIONS = 8
STEPS = 400
RATE = 0.05


def _spread(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places ``begin[i], begin[i] + 1, ...`` of every i, ``size[i]`` of them, one after another."""
    return np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)


def _subwords(words: Words, hashes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the chosen words' subwords, word after word, and how many each word has."""
    start, size = words.start[chosen], (words.end - words.start)[chosen]
    first = np.cumsum(size + 2) - size - 2
    data = np.full(int((size + 2).sum()), 32, dtype=np.uint64)
    data[_spread(first + 1, size)] = words.data[_spread(start, size)]
    owner = np.repeat(np.arange(len(size)), size + 2)
    left = np.repeat(first + size + 2, size + 2) - np.arange(len(data))
    # An n-gram starts at a character, not within one.
    opens = (data & np.uint64(0xC0)) != 0x80
    owners, buckets = [np.arange(len(size))], [hashes[chosen]]
    total = np.zeros(len(data), dtype=np.uint64)
    for n in range(min(max(GRAMS), len(data))):
        total[: len(data) - n] = total[: len(data) - n] * np.uint64(0x100000001B3) + data[n:] + np.uint64(1)
        if n + 1 in GRAMS:
            whole = opens & (left > n)
            owners.append(owner[whole])
            buckets.append(mixed(total[whole] + np.uint64(n)))
    owners_ = np.concatenate(owners)
    order = np.argsort(owners_, kind="stable")
    return (np.concatenate(buckets)[order] & np.uint64(BUCKETS - 1)).astype(np.int64), np.bincount(owners_, minlength=len(size))


class Run:
    """The distinct words of a run of texts, and the subwords of each."""

    def __init__(self, words: Words) -> None:
        hashes = word_hashes(words)
        distinct, places, self.which = np.unique(hashes, return_index=True, return_inverse=True)
        self.subwords, self.size = _subwords(words, hashes, places)
        self.begin = np.cumsum(self.size) - self.size
        self.text, self.n_texts = words.text_of(), len(words.counts)

    def seen(self) -> tuple[np.ndarray, np.ndarray]:
        """Every text with each of its distinct subwords once."""
        text, word = np.divmod(np.unique(self.text * max(1, len(self.size)) + self.which), max(1, len(self.size)))
        found = np.unique(np.repeat(text, self.size[word]) * BUCKETS + self.subwords[_spread(self.begin[word], self.size[word])])
        return np.divmod(found, BUCKETS)

    def shares(self, known: np.ndarray) -> np.ndarray:
        """For every text, the share that each of the ``known`` subwords (sorted) has in all its subwords."""
        column = np.minimum(np.searchsorted(known, self.subwords), len(known) - 1)
        hit = known[column] == self.subwords
        hits = np.bincount(np.repeat(np.arange(len(self.size)), self.size)[hit], minlength=len(self.size))
        column, begin = column[hit], np.cumsum(hits) - hits
        used = np.flatnonzero(hits[self.which])
        word = self.which[used]
        cell = np.repeat(self.text[used], hits[word]) * len(known) + column[_spread(begin[word], hits[word])]
        counts = np.bincount(cell, minlength=self.n_texts * len(known)).reshape(self.n_texts, len(known))
        total = np.bincount(self.text, self.size[self.which], self.n_texts)
        return (counts / np.maximum(total, 1)[:, None]).astype(np.float32)


def _label_counts(texts: DataFrame) -> DataFrame:
    """``subword, n, n_toxic``: how many texts, and how many toxic ones, have each subword."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            labels, at = batch.column(1).to_numpy(zero_copy_only=False), 0
            for words in word_runs(batch.column(0), SPACED):
                text, subword = Run(words).seen()
                counts[0] += np.bincount(subword, minlength=BUCKETS)
                counts[1] += np.bincount(subword[labels[at + text] == 1], minlength=BUCKETS)
                at += len(words.counts)
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], ["subword", "n", "n_toxic"])

    counted = texts.select("body", "label").mapInArrow(of_task, "subword long, n long, n_toxic long")
    return counted.groupBy("subword").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))


def _telling(counts: DataFrame, n: int, n_toxic: int) -> np.ndarray:
    """The subwords, sorted, whose presence says most about the label; there are at most ``MOST_VECTORS``."""
    toxic, other = F.col("n_toxic") / n_toxic, (F.col("n") - F.col("n_toxic")) / (n - n_toxic)
    share = F.col("n") / n
    errors = F.abs(toxic - other) / F.sqrt(share * (1 - share) * (1 / n_toxic + 1 / (n - n_toxic)))
    rows = counts.where((F.col("n") >= LEAST_SEEN) & (F.col("n") < n)).withColumn("errors", errors).where(F.col("errors") > LEAST_ERRORS)
    return np.sort(np.array([r.subword for r in rows.orderBy(F.desc("errors"), "subword").limit(MOST_VECTORS).collect()], np.int64))


def _shares(text: Column, known: np.ndarray) -> Column:
    def of_texts(texts: pa.Array) -> pa.Array:
        rows = [Run(words).shares(known) for words in word_runs(texts, SPACED)]
        flat = np.concatenate([np.empty(0, np.float32), *(r.ravel() for r in rows)])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * len(known)), pa.array(flat))

    return F.arrow_udf(of_texts, "array<float>")(text)


def _softmax(z: np.ndarray) -> np.ndarray:
    p = np.exp(z - z.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def trained(shares: np.ndarray, labels: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subword vectors, softmax weights and bias, learned together from the texts' subword shares."""
    random = np.random.default_rng(seed)
    parts = [random.standard_normal((shares.shape[1], DIMENSIONS)) * 0.1, random.standard_normal((DIMENSIONS, 2)) * 0.1, np.zeros((1, 2))]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in parts]
    for step in range(1, STEPS + 1):
        vectors, weights, bias = parts
        means = shares @ vectors
        wrong = _softmax(means @ weights + bias)
        wrong[np.arange(len(labels)), labels] -= 1
        wrong /= len(labels)
        for part, moment, g in zip(parts, moments, (shares.T @ (wrong @ weights.T), means.T @ wrong, wrong.sum(0, keepdims=True))):
            moment[0] = 0.9 * moment[0] + 0.1 * g
            moment[1] = 0.99 * moment[1] + 0.01 * g * g
            part -= RATE * moment[0] / (1 - 0.9**step) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)
    return tuple(parts)


def _scores(text: Column, known: np.ndarray, vectors: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> Column:
    def of_texts(texts: pa.Array) -> pa.Array:
        rows = [_softmax(Run(words).shares(known) @ vectors @ weights + bias)[:, 1] for words in word_runs(texts, SPACED)]
        return pa.array(np.concatenate([np.empty(0), *rows]))

    return F.arrow_udf(of_texts, "double")(text)


def toxicity(
    documents: DataFrame, labels: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
    most_texts: int = MOST_TEXTS,
) -> DataFrame:
    """Per document row: ``doc_id, held_out, score``, the probability of label 1.

    ``labels`` holds 0 or 1 for some ids; rows with another value, or where
    ``held_out`` (a condition on the id) is true, are not learned from. Of the
    others the model learns from at most ``most_texts``. Words stand between
    white space, and A-Z count as lower case. Null and empty texts get the
    score of a text without any telling subword. If there are too few labels
    to tell texts apart, all texts get the share of label 1, which is a half
    without labels. Repeated rows are scored each time; other columns are ignored.
    """
    known_labels = labels.select(F.col(doc_id), F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    chosen = known_labels.where(~F.coalesce(held_out, F.lit(False))).distinct().orderBy(F.xxhash64(doc_id), "label").limit(most_texts)
    texts = saved(documents.select(F.col(doc_id), F.col(text).alias("body")).join(F.broadcast(chosen), doc_id).select("body", "label"), "labelled-texts")
    n, n_toxic = texts.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    found = _telling(_label_counts(texts), n, n_toxic) if 0 < n_toxic < n else np.empty(0, np.int64)
    score = F.lit((n_toxic + 1) / (n + 2))
    if len(found):
        rows = texts.select(_shares(F.col("body"), found).alias("shares"), "label").toArrow()
        shares = rows["shares"].combine_chunks().flatten().to_numpy().reshape(-1, len(found))
        score = _scores(F.col(text), found, *trained(shares, rows["label"].to_numpy()))
    return documents.select(doc_id, F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
