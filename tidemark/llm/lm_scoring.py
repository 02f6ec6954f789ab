"""Scoring texts with language models that are learned from the same corpus.

Two models are learned from the training documents and score all documents:
single words with add-one smoothing, and causal self-attention over subword ids
(:mod:`tidemark.llm.attention`). Both learn from the whole text of every
training document.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import attention
from tidemark.llm.tables import saved
from tidemark.llm.words import SPACED, Words, word_hashes, word_runs

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words with at least one in this many of all tokens go to every task; there are no more than that of them.
FREQUENT = 1 << 21
BATCH = 256
ROUNDS = 2
# Distinct words that a task gathers, or a worker remembers, before it starts afresh.
MOST_WORDS = 1 << 19


class Subwords:
    """Subword ids of words, remembered per word hash within a worker process."""

    kept: dict[bytes, Subwords] = {}

    def __init__(self, ranks: bytes) -> None:
        table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines())}
        self.encoding = tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.end = len(table)
        self.forget()

    @staticmethod
    def of(ranks: bytes) -> Subwords:
        if ranks not in Subwords.kept:
            Subwords.kept[ranks] = Subwords(ranks)
        return Subwords.kept[ranks]

    def forget(self) -> None:
        # Sorted hashes of the known words, and where in `ends` their ids are.
        self.known, self.number = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def encode(self, word: str) -> list[int]:
        return self.encoding.encode_ordinary(" " + word)

    def numbers(self, words: Words, hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """For distinct words, given by sorted hash and a place in the run, where their ids are kept."""
        if len(self.known) > MOST_WORDS:
            self.forget()
        slots = np.searchsorted(self.known, hashes)
        old = np.append(self.known, np.uint64(0))[slots] == hashes
        old &= slots < len(self.known)
        numbers = np.append(self.number, -1)[slots]
        new = np.flatnonzero(~old)
        if len(new):
            body = words.data.tobytes()
            spans = zip(words.start[places[new]].tolist(), words.end[places[new]].tolist())
            coded = [self.encode(body[a:b].decode("utf-8", "replace")) for a, b in spans]
            numbers[new] = len(self.ends) - 1 + np.arange(len(new))
            self.known, self.number = np.insert(self.known, slots[new], hashes[new]), np.insert(self.number, slots[new], numbers[new])
            self.ids = np.concatenate([self.ids, np.fromiter((i for ids in coded for i in ids), np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in coded])])
        return numbers

    def flat(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a row of words, and how many each word has."""
        begin, size = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        ends = np.cumsum(size)
        return self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + size, size)], size

    def of_run(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a run, each followed by the end mark, and where each text starts."""
        distinct, places, which = np.unique(hashes, return_index=True, return_inverse=True)
        ids, size = self.flat(self.numbers(words, distinct, places)[which])
        first = np.concatenate([[0], np.cumsum(size)])[words.first]
        return np.insert(ids, first[1:], self.end), first + np.arange(len(first))


def _counted(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(which, np.concatenate(counts), len(distinct))


def _token_counts(texts: DataFrame, ranks: bytes) -> DataFrame:
    """``is_word, key, n``: how often each word (by hash) and each subword id occurs in a column of texts."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords.of(ranks)
        ids = np.zeros(subwords.end + 1)
        keys, counts = [np.empty(0, np.uint64)], [np.empty(0)]

        def rows(is_word: bool, key: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            columns = [pa.array(np.full(len(key), is_word)), pa.array(key.view(np.int64)), pa.array(n.astype(np.int64))]
            return pa.RecordBatch.from_arrays(columns, ["is_word", "key", "n"])

        for batch in batches:
            for words in word_runs(batch.column(0), SPACED):
                distinct, places, n = np.unique(word_hashes(words), return_index=True, return_counts=True)
                found, size = subwords.flat(subwords.numbers(words, distinct, places))
                ids += np.bincount(found, np.repeat(n, size), len(ids))
                ids[subwords.end] += len(words.counts)
                keys.append(distinct)
                counts.append(n)
                if sum(map(len, keys)) > 2 * MOST_WORDS:
                    merged = _counted(keys, counts)
                    keys, counts = [merged[0]], [merged[1]]
                    if len(merged[0]) > MOST_WORDS:
                        yield rows(True, *merged)
                        keys, counts = [merged[0][:0]], [merged[1][:0]]
        yield rows(True, *_counted(keys, counts))
        used = np.flatnonzero(ids)
        yield rows(False, used, ids[used])

    return texts.mapInArrow(of_task, "is_word boolean, key long, n long").groupBy("is_word", "key").agg(F.sum("n").alias("n"))


def _subword_ids(text: Column, ranks: bytes) -> Column:
    """The subword ids of every text, followed by the end mark."""

    def of_texts(texts: pa.Array) -> pa.Array:
        subwords, ids, sizes = Subwords.of(ranks), [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
        for words in word_runs(texts, SPACED):
            found, first = subwords.of_run(words, word_hashes(words))
            ids.append(found.astype(np.int32))
            sizes.append(np.diff(first))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), pa.array(np.concatenate(ids)))

    return F.arrow_udf(of_texts, "array<int>")(text)


def _trained(texts: DataFrame, vocabulary: attention.Vocabulary, rounds: int) -> np.ndarray:
    """Parameters after ``rounds`` in which every task trains on all windows of its texts and the results are averaged."""
    parameters = attention.first_parameters()
    for _ in range(rounds):
        start = parameters

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trainer = attention.Trainer(start)
            for batch in batches:
                ids = batch.column(0)
                first = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
                for windows in attention.training_windows(ids.flatten().to_numpy(), first, len(vocabulary.group) - 1, BATCH):
                    trainer.learn(vocabulary, windows)
            if trainer.seen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([trainer.seen], pa.int64()), pa.array([trainer.parameters.tolist()], pa.list_(pa.float32()))], ["seen", "parameters"]
                )

        learned = texts.mapInArrow(learn, "seen long, parameters array<float>")
        means = (
            learned.select("seen", F.posexplode("parameters").alias("place", "value"))
            .groupBy("place").agg((F.sum(F.col("seen") * F.col("value")) / F.sum("seen")).alias("value")).toPandas()
        )
        parameters = start.copy()
        parameters[means["place"]] = means["value"]
    return parameters


SCORED = "n_tokens long, n_known long, word_score double, score double, rare array<long>"


def _scored(text: Column, ranks: bytes, frequent: np.ndarray, counts: np.ndarray, parameters: np.ndarray, vocabulary: attention.Vocabulary) -> Column:
    """Per text: the attention model's score, the word model's over frequent words, and the hashes of all other words."""
    logs = np.log10(counts + 1.0)

    def of_texts(texts: pa.Array) -> pa.Array:
        subwords = Subwords.of(ranks)
        columns: list[list[np.ndarray]] = [[], [], [], [], []]
        for words in word_runs(texts, SPACED):
            hashes = word_hashes(words)
            slot = np.minimum(np.searchsorted(frequent, hashes), max(0, len(frequent) - 1))
            known = frequent[slot] == hashes if len(frequent) else np.zeros(len(hashes), bool)
            sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[words.first])
            ids, first = subwords.of_run(words, hashes)
            found = (words.counts, sums(known), sums(np.where(known, logs[slot] if len(logs) else 0.0, 0.0)),
                     attention.log_probabilities(parameters, vocabulary, ids, first) / np.log(10))
            for column, value in zip(columns, found):
                column.append(value)
            columns[4].append(hashes[~known])
        if not columns[0]:
            columns = [[np.empty(0)] for _ in range(4)] + [[np.empty(0, np.uint64)]]
        n, known_n, word_score, score, rare = (np.concatenate(c) for c in columns)
        ends = np.concatenate([[0], np.cumsum(n - known_n)]).astype(np.int32)
        rares = pa.ListArray.from_arrays(pa.array(ends), pa.array(rare.view(np.int64)))
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(known_n, pa.int64()), pa.array(word_score, pa.float64()), pa.array(score, pa.float64()), rares],
            names=["n_tokens", "n_known", "word_score", "score", "rare"],
        )

    return F.arrow_udf(of_texts, SCORED)(text)


def lm_scores(
    documents: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None, rounds: int = ROUNDS
) -> DataFrame:
    """Per document row: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    Rows where ``held_out`` is true are scored but not learned from. Tokens are
    lower-cased words and one end mark per text. ``base_score`` is the log10
    probability of the text under word counts with add-one smoothing, ``score``
    under the attention model. A null or empty text is only its end mark.
    Repeated rows are learned from and scored each time; with no training rows
    every word is unknown. ``tokenizer_dir`` holds the subword vocabulary and
    defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        ranks = file.read()
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("body"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.where("not held_out").select("body")
    counts = saved(_token_counts(training, ranks), "token-counts")
    words = counts.where("is_word").select(F.col("key").alias("hash"), "n")
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ids = counts.where("not is_word").toPandas()
    id_counts = np.zeros(Subwords.of(ranks).end + 1)
    id_counts[ids["key"]] = ids["n"]
    vocabulary, n_texts = attention.Vocabulary.of_counts(id_counts), int(id_counts[-1])
    train_tokens, vocabulary_size = n_words + n_texts, distinct + (n_texts > 0)

    frequent = words.where(F.col("n") * FREQUENT >= n_words).toPandas()
    hashes = frequent["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    parameters = _trained(saved(training.select(_subword_ids(F.col("body"), ranks).alias("ids")), "training-ids"), vocabulary, rounds)

    read = saved(
        rows.select(F.monotonically_increasing_id().alias("row"), "id", "held_out",
                    _scored(F.col("body"), ranks, hashes[order], frequent["n"].to_numpy()[order], parameters, vocabulary).alias("s"))
        .select("row", "id", "held_out", "s.*"),
        "scored-documents",
    )
    rare = (
        read.select("row", F.explode("rare").alias("hash")).join(words, "hash")
        .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_score"))
    )
    end_score = float(np.log10(n_texts + 1))
    total = F.lit(float(np.log10(train_tokens + vocabulary_size + 1)))
    return read.join(rare, "row", "left").select(
        F.col("id").alias(doc_id), "held_out", (F.col("n_tokens") + 1).alias("n_tokens"),
        (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("word_score") + F.coalesce("more_score", F.lit(0.0)) + end_score - (F.col("n_tokens") + 1) * total).alias("base_score"),
        "score",
    )
