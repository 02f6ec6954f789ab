"""A small causal self-attention model of subword ids, written and trained in numpy.

The next id is predicted in two steps: its class, by attention over the ids
before it in the window, then the id within its class, by how often it occurs
in the corpus. Classes hold about equal shares of all occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

WINDOW = 16
OVERLAP = WINDOW // 2
DIMENSIONS = 8
CLASSES = 32
# Ids that are frequent have an embedding of their own; the others share the rest of the table.
OWN_EMBEDDINGS = 4096
EMBEDDINGS = 5120


# Stands after a text's end in its last training window; nothing is learned from it.
PADDING = -1


@dataclass
class Vocabulary:
    """Per subword id: its embedding, its class, and its log probability within the class. The last id marks a text's end."""

    embedding: np.ndarray
    group: np.ndarray
    within: np.ndarray

    @staticmethod
    def of_counts(counts: np.ndarray) -> Vocabulary:
        ids = np.argsort(-counts, kind="stable")
        embedding = OWN_EMBEDDINGS + np.arange(len(counts)) % (EMBEDDINGS - OWN_EMBEDDINGS)
        embedding[ids[:OWN_EMBEDDINGS]] = np.arange(min(len(ids), OWN_EMBEDDINGS))
        mass = counts + 1.0
        group = np.empty(len(counts), dtype=np.int64)
        group[ids] = np.minimum((np.cumsum(mass[ids]) - mass[ids]) / mass.sum() * CLASSES, CLASSES - 1).astype(np.int64)
        within = np.log(mass) - np.log(np.bincount(group, mass, CLASSES)[group])
        return Vocabulary(embedding.astype(np.int32), group.astype(np.int32), within.astype(np.float32))


SHAPES = {
    "ids": (EMBEDDINGS, DIMENSIONS), "places": (WINDOW, DIMENSIONS), "query": (DIMENSIONS, DIMENSIONS), "key": (DIMENSIONS, DIMENSIONS),
    "value": (DIMENSIONS, DIMENSIONS), "output": (DIMENSIONS, CLASSES), "bias": (CLASSES,),
}


def first_parameters(seed: int = 0) -> np.ndarray:
    """The starting point of training, as one flat array."""
    random = np.random.default_rng(seed)
    return np.concatenate([(random.standard_normal(shape) * (0 if name == "bias" else 0.3)).ravel() for name, shape in SHAPES.items()]).astype(np.float32)


def _parts(flat: np.ndarray) -> dict[str, np.ndarray]:
    parts, at = {}, 0
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        parts[name] = flat[at : at + size].reshape(shape)
        at += size
    return parts


# Keeps the logarithm of a probability finite that is zero in single precision.
TINY = np.float32(1e-30)
FUTURE = np.triu(np.full((WINDOW, WINDOW), -1e9, dtype=np.float32), 1)


def _times(x: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """``x @ matrix`` for all positions of all windows in one product."""
    return (x.reshape(-1, x.shape[-1]) @ matrix).reshape(*x.shape[:-1], -1)


def _softmax(x: np.ndarray) -> np.ndarray:
    """Shares along the last axis, in place. The largest value becomes zero first, so that no sum overflows or vanishes."""
    x -= x.max(-1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(-1, keepdims=True)
    return x


def _forward(p: dict[str, np.ndarray], inputs: np.ndarray, start: int = 0) -> dict[str, np.ndarray]:
    """Attention and class probabilities ``z`` for a batch of windows of embedding numbers, from place ``start`` of each window on."""
    h = p["ids"][inputs] + p["places"]
    asking = h[:, start:]
    q, k, v = _times(asking, p["query"] * DIMENSIONS**-0.5), _times(h, p["key"]), _times(h, p["value"])
    a = _softmax(q @ k.transpose(0, 2, 1) + FUTURE[start:])
    o = asking + a @ v
    return {"h": h, "q": q, "k": k, "v": v, "a": a, "o": o, "z": _softmax(_times(o, p["output"]) + p["bias"])}


def _gradient(p: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray, real: np.ndarray) -> np.ndarray:
    """The gradient of the mean loss over the targets that are ``real``."""
    f = _forward(p, inputs)
    dz = f["z"]
    dz[np.arange(len(inputs))[:, None], np.arange(WINDOW), targets] -= 1
    dz *= (real / real.sum(dtype=np.float32))[:, :, None]
    flat = lambda x: x.reshape(-1, x.shape[-1])
    do = dz @ p["output"].T
    da = do @ f["v"].transpose(0, 2, 1)
    ds = f["a"] * (da - (da * f["a"]).sum(-1, keepdims=True))
    dq, dk, dv = ds @ f["k"] * DIMENSIONS**-0.5, ds.transpose(0, 2, 1) @ f["q"], f["a"].transpose(0, 2, 1) @ do
    dh = do + dq @ p["query"].T + dk @ p["key"].T + dv @ p["value"].T
    ids = np.stack([np.bincount(inputs.ravel(), flat(dh)[:, d], EMBEDDINGS) for d in range(DIMENSIONS)], axis=1)
    h = flat(f["h"]).T
    grads = (ids, dh.sum(0), h @ flat(dq), h @ flat(dk), h @ flat(dv), flat(f["o"]).T @ flat(dz), flat(dz).sum(0))
    return np.concatenate([g.ravel() for g in grads]).astype(np.float32)


@dataclass
class Trainer:
    """Adam over batches of windows; ``seen`` counts the ids learned from."""

    parameters: np.ndarray
    rate: float = 0.02
    seen: int = 0
    steps: int = 0
    moments: list = field(default_factory=lambda: [0.0, 0.0])

    def learn(self, vocabulary: Vocabulary, windows: np.ndarray) -> None:
        """One step on a batch of windows of ``WINDOW + 1`` ids."""
        real = windows[:, 1:] != PADDING
        g = _gradient(_parts(self.parameters), vocabulary.embedding[windows[:, :-1]], vocabulary.group[windows[:, 1:]], real)
        self.steps += 1
        self.seen += int(real.sum())
        self.moments = [0.9 * self.moments[0] + 0.1 * g, 0.99 * self.moments[1] + 0.01 * g * g]
        first, second = self.moments[0] / (1 - 0.9**self.steps), self.moments[1] / (1 - 0.99**self.steps)
        self.parameters = self.parameters - self.rate * first / (np.sqrt(second) + 1e-8)


def training_windows(ids: np.ndarray, first: np.ndarray, end: int, batch: int) -> Iterator[np.ndarray]:
    """Batches of windows of ``WINDOW + 1`` ids that cover texts, given one after another with their starts in ``first``.

    A window begins with the last id of the one before it, and a text's first
    window with the end mark, so each id is predicted once. A text's last
    window is filled up with ``PADDING``.
    """
    sizes = np.diff(first)
    n_windows = -(-sizes // WINDOW)
    text_of = np.repeat(np.arange(len(n_windows)), n_windows)
    start = (np.arange(len(text_of)) - (np.cumsum(n_windows) - n_windows)[text_of]) * WINDOW
    for at in range(0, len(text_of), batch):
        text = text_of[at : at + batch, None]
        places = start[at : at + batch, None] + np.arange(WINDOW + 1)
        windows = ids[np.clip(first[text] + places - 1, 0, len(ids) - 1)]
        yield np.where(places == 0, end, np.where(places > sizes[text], PADDING, windows))


def log_probabilities(parameters: np.ndarray, vocabulary: Vocabulary, ids: np.ndarray, first: np.ndarray, batch: int = 512) -> np.ndarray:
    """Natural log probability of each text in a run.

    ``ids`` holds the texts one after another, each ending in the end mark;
    ``first`` their starts and the end of the last. A text is covered by
    overlapping windows; a window scores only ids that none before it scored,
    so each id counts once. The end mark also stands before a text's first id.
    """
    p = _parts(parameters)
    step = WINDOW - OVERLAP
    sizes = np.diff(first)
    later = np.maximum(0, -(-(sizes - WINDOW) // step))
    embedding, group = vocabulary.embedding[ids], vocabulary.group[ids]
    totals = np.add.reduceat(vocabulary.within[ids].astype(np.float64), first[:-1])
    mark = vocabulary.embedding[-1]
    text_of = np.repeat(np.arange(len(sizes)), later)
    number = 1 + np.arange(len(text_of)) - (np.cumsum(later) - later)[text_of]
    # A text's first window scores all its ids, the later ones only those behind the overlap.
    for texts, starts, fresh in ((np.arange(len(sizes)), np.zeros(len(sizes), np.int64), 0), (text_of, number * step, OVERLAP)):
        for at in range(0, len(texts), batch):
            text, places = texts[at : at + batch], starts[at : at + batch, None] + np.arange(WINDOW)
            last = sizes[text][:, None] - 1
            where = np.minimum(places, last) + first[text][:, None]
            z = _forward(p, np.where(places == 0, mark, embedding[np.maximum(where - 1, 0)]), fresh)["z"]
            chosen = np.log(np.take_along_axis(z, group[where[:, fresh:]][:, :, None], 2)[:, :, 0] + TINY)
            totals += np.bincount(text, (chosen * (places <= last)[:, fresh:]).sum(1), len(sizes))
    return totals
