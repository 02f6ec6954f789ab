"""Licence notices in texts, found through a positional index of rare licence words.

The index posts the rarest words of the licence templates with their places.
Rarity is inverse document frequency: one pass over the texts counts how many
hold each licence word. A text looks up only these words, and each posting
proposes where its template would start. A template is a candidate when enough
of its words stand at their places from there, and counts only when one of its
mandatory phrases stands in full near that start. The rarest word of each
mandatory phrase is always looked up, so no such notice is missed. Short
phrases are templates too: they are looked up by their rarest word and
verified word by word, so all their places are found.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import ALPHANUMERIC, Words, word_hashes, word_runs

# Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Names that texts give to licences, as words; "X" is read in "licensed under the X" and similar openings.
NAMES = {
    "mit license": "mit",
    "apache license 2 0": "apache-2",
    "apache 2 0 license": "apache-2",
    "bsd license": "bsd",
    "isc license": "isc",
    "zlib license": "zlib",
    "gnu general public license v2": "gpl-2",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license v3": "gpl-3",
    "gnu general public license version 3": "gpl-3",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl-2",
    "eclipse public license": "epl",
}
OPENINGS = ("under the", "under the terms of the", "under terms of the")

# Identifiers as they stand after "SPDX-License-Identifier:", as words.
IDENTIFIERS = {
    "mit": "mit",
    "apache 2 0": "apache-2",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "gpl 2 0": "gpl-2",
    "gpl 3 0": "gpl-3",
    "agpl 3 0": "agpl",
    "lgpl 2 1": "lgpl",
    "lgpl 3 0": "lgpl",
    "mpl 2 0": "mpl-2",
    "epl 1 0": "epl",
    "epl 2 0": "epl",
    "isc": "isc",
    "zlib": "zlib",
    "unlicense": "unlicense",
    "cc0 1 0": "cc0",
    "cc by 4 0": "cc-by",
    "cc by sa 4 0": "cc-by-sa",
}

# Openings of licence notices: label, wording, and phrases of which one must stand in full.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction",
     ("permission is hereby granted free of charge",)),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
                 "with the license you may obtain a copy of the license",
     ("apache license version 2", "except in compliance with the license")),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met", ("redistribution and use in source and binary forms",)),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
            "license as published by the free software foundation", ("gnu general public license",)),
    ("gpl-3", "this work is licensed under the gnu general public license version 3", ("general public license version 3",)),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
             "public license as published by the free software foundation", ("gnu lesser general public license",)),
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public "
             "license as published by the free software foundation", ("gnu affero general public license",)),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license",
     ("terms of the eclipse public license",)),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable for "
             "any damages arising from the use of this software", ("in no event will the authors be held liable",)),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
     ("waived all copyright and related or neighboring rights",)),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0",
     ("mozilla public license v 2", "mozilla public license version 2")),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     ("with or without fee is hereby granted",)),
    ("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license",
     ("creative commons attribution 4 0", "creative commons attribution 3 0")),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
     ("creative commons attribution noncommercial",)),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license",
     ("creative commons attribution sharealike",)),
)

# A template is a candidate when this share of its words agrees on one start.
AGREEMENT = 0.5
# The share of a template's distinct words, rarest first, that texts look up.
LOOKED_UP = 0.5


def _short_forms() -> dict[str, str]:
    named = {f"{opening} {name}": label for opening in OPENINGS for name, label in NAMES.items()}
    return named | {f"spdx license identifier {name}": label for name, label in IDENTIFIERS.items()}


class _Index:
    """Word postings of the phrases, short forms and notices, keyed by word hash.

    Phrases and short forms come first; they must stand in full. ``holding``
    is the number of texts that hold each word, out of ``n_texts``.
    """

    def __init__(self, phrases: Mapping[str, str], holding: Mapping[int, int], n_texts: int) -> None:
        short = _short_forms()
        texts = [*phrases, *short, *(text for _, text, _ in TEMPLATES)]
        self.words = [self._hashes(text) for text in texts]
        self.labels = [*phrases.values(), *short.values(), *(label for label, _, _ in TEMPLATES)]
        self.phrases, self.exact = len(phrases), len(phrases) + len(short)
        self.mandatory = [[self._hashes(p) for p in keys] for _, _, keys in TEMPLATES]
        # The licence texts count as documents too, so that a word's rarity is known in a small corpus.
        seen = Counter(w for words in self.words for w in set(words.tolist()))
        idf = {w: math.log((1 + n_texts + len(texts)) / (n + holding.get(w, 0))) for w, n in seen.items()}
        self.postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for t, words in enumerate(self.words):
            values = words.tolist()
            if t < self.exact:
                looked_up = {max(values, key=idf.get)}
            else:
                by_rarity = sorted(set(values), key=lambda w: -idf[w])
                looked_up = set(by_rarity[: math.ceil(LOOKED_UP * len(by_rarity))])
                looked_up |= {max((w for w in phrase.tolist() if w in idf), key=idf.get) for phrase in self.mandatory[t - self.exact]}
            for k, w in enumerate(values):
                if w in looked_up:
                    self.postings[w].append((t, k))
        self.rare = np.sort(np.array(list(self.postings), dtype=np.uint64))
        self.vocabulary = np.sort(np.array(list(seen), dtype=np.uint64))

    @staticmethod
    def _hashes(text: str) -> np.ndarray:
        return word_hashes(next(word_runs(pa.array([text]), ALPHANUMERIC)))

    def _agreement(self, hashes: np.ndarray, template: int, start: int) -> float:
        """The share of a template's words that stand at their places when it starts at ``start``, perhaps before the text."""
        words = self.words[template][max(0, -start) :]
        there = hashes[max(0, start) : max(0, start) + len(words)]
        return np.count_nonzero(there == words[: len(there)]) / len(self.words[template])

    def _verified(self, hashes: np.ndarray, template: int, start: int) -> bool:
        """Whether a mandatory phrase stands in the stretch that the template would cover."""
        near = hashes[max(0, start - 5) : max(0, start + len(self.words[template]) + 5)]
        return any(
            np.array_equal(near[k : k + len(phrase)], phrase)
            for phrase in self.mandatory[template - self.exact]
            for k in np.flatnonzero(near == phrase[0])
        )

    def scan(self, hashes: np.ndarray, places: np.ndarray) -> dict:
        """Phrases and templates of one text, given its word hashes and the places of the words that it looks up."""
        exact: set[tuple[int, int]] = set()
        proposed: set[tuple[int, int]] = set()
        for place in places.tolist():
            for t, k in self.postings[int(hashes[place])]:
                start = place - k
                if t >= self.exact:
                    proposed.add((start, t))
                elif start >= 0 and np.array_equal(hashes[start : start + len(self.words[t])], self.words[t]):
                    exact.add((start, t))
        base = [(start, t) for start, t in exact if t < self.phrases]
        named = {self.labels[t] for _, t in base}
        labels, score = {self.labels[t] for _, t in exact}, 1.0 if exact else 0.0
        for start, t in proposed:
            agreement = self._agreement(hashes, t, start)
            if agreement >= AGREEMENT and self._verified(hashes, t, start):
                labels.add(self.labels[t])
                score = max(score, agreement)
        return {"n_base": len(base), "first_word": min(base)[0] if base else None, "last_word": max(base)[0] if base else None,
                "base_labels": ",".join(sorted(named)), "labels": ",".join(sorted(labels)), "score": score}


FOUND = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def _word_frequencies(texts: DataFrame, phrases: Mapping[str, str]) -> tuple[dict[int, int], int]:
    """In how many of the texts (the only column) each licence word stands, by word hash, and the number of texts.

    The result has one entry per word of the licence templates, a few hundred at any number of texts.
    """
    wanted = _Index(phrases, {}, 0).vocabulary

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, n_texts = np.zeros(len(wanted), np.int64), 0
        for batch in batches:
            n_texts += batch.num_rows
            for words in word_runs(batch.column(0), ALPHANUMERIC):
                hashes = word_hashes(words)
                slot = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                places = np.flatnonzero(wanted[slot] == hashes)
                text = np.searchsorted(words.first, places, side="right")
                # One number per pair of text and word, so that repeats within a text count once.
                holding += np.bincount(np.unique(text * len(wanted) + slot[places]) % len(wanted), minlength=len(wanted))
        columns = [pa.array(np.append(wanted.view(np.int64), 0)), pa.array(np.append(np.zeros(len(wanted), bool), True)), pa.array(np.append(holding, n_texts))]
        yield pa.RecordBatch.from_arrays(columns, ["word", "is_total", "n"])

    counts = texts.mapInArrow(of_task, "word long, is_total boolean, n long").groupBy("word", "is_total").agg(F.sum("n").alias("n")).collect()
    return {r.word % (1 << 64): r.n for r in counts if not r.is_total}, sum(r.n for r in counts if r.is_total)


def licence_scan(documents: DataFrame, text: str = "text", into: str = "licences", phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """``documents`` with a struct column ``into``: the licences named in every text.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, first
    and last start (in words) of the ``phrases``; ``base_labels``: their
    labels; ``labels``: these and the labels of licence names, SPDX identifiers
    and licence notices; ``score``: 1 for a phrase, name or identifier, else the best agreement with a notice, else 0. Labels are
    distinct, sorted and comma-joined. Null and empty texts have no words, no
    labels and null places. Other columns and repeated rows stay; a column
    named ``into`` is replaced.
    """
    holding, n_texts = _word_frequencies(documents.select(text), phrases)

    def of_texts(texts: pa.Array) -> pa.Array:
        index = _Index(phrases, holding, n_texts)
        none = {"n_base": 0, "first_word": None, "last_word": None, "base_labels": "", "labels": "", "score": 0.0}
        rows = []
        for words in word_runs(texts, ALPHANUMERIC):
            rows += _scan_run(index, words, none)
        fields = [(name, {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[kind])
                  for name, kind in (field.split() for field in FOUND.split(", "))]
        return pa.array(rows, pa.struct(fields))

    return documents.withColumn(into, F.arrow_udf(of_texts, FOUND)(F.col(text)))


def _scan_run(index: _Index, words: Words, none: dict) -> list[dict]:
    hashes = word_hashes(words)
    slot = np.minimum(np.searchsorted(index.rare, hashes), len(index.rare) - 1)
    places = np.flatnonzero(index.rare[slot] == hashes)
    rows = []
    cuts = np.searchsorted(places, words.first)
    for t, count in enumerate(words.counts.tolist()):
        found = none
        if cuts[t] < cuts[t + 1]:
            first = words.first[t]
            found = index.scan(hashes[first : words.first[t + 1]], places[cuts[t] : cuts[t + 1]] - first)
        rows.append({"n_words": count, **found})
    return rows
