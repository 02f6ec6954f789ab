"""The attention model against a plain loop, and after long training on real texts."""

import math
import os

import numpy as np

from tests.llm.brute import LOWER, spaced
from tidemark.llm import attention, lm_scoring


def plain_score(parameters, vocabulary, ids):
    """One text's log probability, id by id: each is predicted from its window's earlier ids alone."""
    p = {name: part.astype(float) for name, part in attention._parts(parameters).items()}
    step, total = attention.WINDOW - attention.OVERLAP, 0.0
    for at, target in enumerate(ids):
        start = 0 if at < attention.WINDOW else ((at - attention.WINDOW) // step + 1) * step
        before = [ids[k - 1] if k else len(vocabulary.group) - 1 for k in range(start, at + 1)]
        h = [p["ids"][vocabulary.embedding[i]] + p["places"][k] for k, i in enumerate(before)]
        asked = [math.exp((h[-1] @ p["query"]) @ (x @ p["key"]) / math.sqrt(attention.DIMENSIONS)) for x in h]
        mixed = h[-1] + sum(a * (x @ p["value"]) for a, x in zip(asked, h)) / sum(asked)
        weights = np.exp(mixed @ p["output"] + p["bias"])
        total += math.log(weights[vocabulary.group[target]] / weights.sum()) + vocabulary.within[target]
    return total


def test_scores_equal_a_plain_loop():
    random = np.random.default_rng(3)
    vocabulary = attention.Vocabulary.of_counts(random.integers(0, 50, 40).astype(float))
    parameters = attention.first_parameters(1) * 2
    sizes = [1, 5, 16, 17, 24, 25, 60]
    first = np.cumsum([0, *sizes])
    ids = random.integers(0, 40, first[-1])
    scores = attention.log_probabilities(parameters, vocabulary, ids, first, 3)
    assert np.allclose(scores, [plain_score(parameters, vocabulary, ids[a:b]) for a, b in zip(first[:-1], first[1:])], rtol=1e-4)


def test_long_training_keeps_scores_finite_and_beats_frequencies(spark, data_root):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], lm_scoring.VOCABULARY_FILE), "rb") as file:
        subwords = lm_scoring.Subwords.of(file.read())
    texts = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").orderBy("doc_id").select("text").collect()]
    coded = [np.array([i for w in spaced((t or "").translate(LOWER)) for i in subwords.encode(w)] + [subwords.end]) for t in texts]
    train, held_out = coded[:160], coded[160:]
    counts = np.bincount(np.concatenate(train), minlength=subwords.end + 1).astype(float)
    vocabulary, trainer = attention.Vocabulary.of_counts(counts), attention.Trainer(attention.first_parameters())
    starts = lambda rows: np.cumsum([0, *map(len, rows)])
    while trainer.steps < 3000:
        for windows in attention.training_windows(np.concatenate(train), starts(train), subwords.end, 64):
            trainer.learn(vocabulary, windows)
    ids = np.concatenate(held_out)
    scores = attention.log_probabilities(trainer.parameters, vocabulary, ids, starts(held_out))
    frequencies = np.log((counts[ids] + 1) / (counts.sum() + len(counts)))
    assert np.isfinite(scores).all() and scores.sum() > frequencies.sum()
