"""Passages that repeat themselves: runs of words with a period, as left by stuck generators and broken exports.

A run is a stretch of words in which words ``period`` places apart are equal
and that no neighbouring word extends. Runs count from four periods and six
words on. They are found with a suffix automaton: its states hold the stretches
that end at the same places, and the suffix links from a prefix's state to the
root pass through everything that ends there. Reading a word gives that path a
new colour, the word's place. The path's old colours tell where each of its
stretches ended last, and a stretch that is longer than the distance to its
last end repeats itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import SPACED, Words, word_hashes, word_runs

LEAST_PERIODS = 4
LEAST_WORDS = 6

FOUND = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links and longest lengths of the states of all stretches of ``words``, and the state of every prefix."""
    after, link, longest, prefixes = [{}], [-1], [0], []
    last = 0
    for word in words:
        new = len(link)
        after.append({})
        longest.append(longest[last] + 1)
        at = last
        while at >= 0 and word not in after[at]:
            after[at][word] = new
            at = link[at]
        if at < 0:
            link.append(0)
        else:
            known = after[at][word]
            if longest[known] == longest[at] + 1:
                link.append(known)
            else:
                split = new + 1
                link.append(split)
                after.append(after[known].copy())
                longest.append(longest[at] + 1)
                link.append(link[known])
                link[known] = split
                while at >= 0 and after[at].get(word) == known:
                    after[at][word] = split
                    at = link[at]
        prefixes.append(new)
        last = new
    return link, longest, prefixes


def _heavy_paths(link: list[int], longest: list[int]) -> list[int]:
    """For every state, the top of its heavy path: on the way to the root, paths change only a logarithmic number of times."""
    order = np.argsort(np.array(longest), kind="stable").tolist()
    size, heavy, top = [1] * len(link), [-1] * len(link), [0] * len(link)
    for state in reversed(order[1:]):
        above = link[state]
        size[above] += size[state]
        if heavy[above] < 0 or size[state] > size[heavy[above]]:
            heavy[above] = state
    for state in order[1:]:
        above = link[state]
        top[state] = top[above] if heavy[above] == state else state
    return top


def runs_of(words: list[int]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word numbers, by start and period.

    The coloured stretches of a path are what a link-cut tree calls preferred
    paths. The automaton is complete before the first access, so they are
    kept as stacks along its heavy paths, the one nearest the root on top.
    """
    link, longest, prefixes = _automaton(words)
    top = _heavy_paths(link, longest)
    colours: dict[int, list[tuple[int, int]]] = {}
    found: dict[tuple[int, int], int] = {}
    for place, state in enumerate(prefixes):
        before = -1
        while state > 0:
            path, length = top[state], longest[state]
            stack = colours.setdefault(path, [])
            passed = []
            while stack and stack[-1][0] <= length:
                passed.append(stack.pop())
            if stack and (not passed or passed[-1][0] < length):
                passed.append((length, stack[-1][1]))
            stack.append((length, place))
            # From the deepest on: of several stretches that last ended together, the longest counts.
            for reach, ended in reversed(passed):
                period = place - ended
                if ended != before and reach >= (LEAST_PERIODS - 1) * period and reach + period >= LEAST_WORDS:
                    found[place - reach - period + 1, period] = reach + period
                before = ended
            state = link[path]
    return [(start, length, period) for (start, period), length in sorted(found.items())]


def repeating_regions(words: Words, hashes: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the regions that hold all runs, in order and apart.

    Behind its first period, every word of a run was last seen at most one
    period ago. So for periods up to each power of two, a run shows as an
    unbroken row of such words that is three periods long.
    """
    n = len(hashes)
    order = np.argsort(hashes, kind="stable")
    text = words.text_of()
    again = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    distance = np.full(n, n + 1)
    distance[order[1:][again]] = np.diff(order)[again]
    regions, reach = [], 1
    while reach * LEAST_PERIODS < 2 * max(words.counts, default=0):
        edge = np.diff(np.concatenate([[0], (distance <= reach).astype(np.int8), [0]]))
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        shortest = reach // 2 + 1
        long = end - start >= max((LEAST_PERIODS - 1) * shortest, LEAST_WORDS - reach)
        start, end = start[long], end[long]
        regions += zip(np.maximum(start - reach, words.first[text[start]]).tolist(), end.tolist())
        reach *= 2
    joined: list[tuple[int, int]] = []
    for start, end in sorted(regions):
        if joined and start < joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def _joined_words(words: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of every text with one space between them: bytes of each text, and all bytes."""
    text = words.text_of()[kept]
    start, end = words.start[kept], words.end[kept]
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[start] += 1
    inside[end] -= 1
    take = np.cumsum(inside[:-1]).astype(bool)
    # White space follows every word that has another one after it in its text.
    spaces = end[:-1][text[1:] == text[:-1]]
    take[spaces] = True
    data = words.data.copy()
    data[spaces] = ord(" ")
    sizes = np.bincount(text, end - start, len(words.counts)) + np.maximum(np.bincount(text, minlength=len(words.counts)) - 1, 0)
    return sizes.astype(np.int64), data[take]


def repeats(text: Column) -> Column:
    """``struct(n_words, runs, collapsed)`` of every whole text.

    Words stand between ASCII white space and are compared exactly; places
    count from 0. ``runs`` is ordered by start, then period. ``collapsed`` is
    the text's words joined by one space, without those that a run contains
    after its first period. A null or blank text has no words, no runs and an
    empty ``collapsed``.
    """

    def of_texts(texts: pa.Array) -> pa.Array:
        n_words, n_runs, runs = [np.empty(0, np.int64)], [np.zeros(1, np.int64)], []
        sizes, bodies = [np.zeros(1, np.int64)], [np.empty(0, np.uint8)]
        for words in word_runs(texts, SPACED, lower=False):
            hashes, text = word_hashes(words), words.text_of()
            dropped, counts = np.zeros(len(hashes) + 1, np.int64), np.zeros(len(words.counts), np.int64)
            for a, b in repeating_regions(words, hashes):
                owner = int(text[a])
                for start, length, period in runs_of(np.unique(hashes[a:b], return_inverse=True)[1].tolist()):
                    runs.append((a + start - int(words.first[owner]), length, period))
                    counts[owner] += 1
                    dropped[a + start + period] += 1
                    dropped[a + start + length] -= 1
            size, body = _joined_words(words, np.cumsum(dropped[:-1]) == 0)
            n_words.append(words.counts)
            n_runs.append(counts)
            sizes.append(size)
            bodies.append(body)
        start, length, period = np.array(runs, np.int64).reshape(-1, 3).T
        found = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], names=["start", "length", "period"])
        ends, body = np.cumsum(np.concatenate(sizes)), np.concatenate(bodies)
        collapsed = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(body)).cast(pa.string())
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(n_runs)).astype(np.int32)), found)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(n_words), pa.int64()), lists, collapsed], names=["n_words", "runs", "collapsed"])

    return F.arrow_udf(of_texts, FOUND)(text)


def repetition_report(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document row its number of runs, its longest run (of equally long ones the first, then that of the least period), and digests.

    ``runs_sha256`` is taken over a line ``start,length,period`` per run, ``collapsed_sha256`` over the collapsed text
    (see :func:`repeats`). Rows without runs have nulls for the longest run. Other columns are ignored.
    """
    found = documents.select(F.col(doc_id).alias("doc"), repeats(F.col(text)).alias("found")).select("doc", "found.*")
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    return found.select("*", longest.alias("longest")).select(
        F.col("doc").alias(doc_id), F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), "longest.length",
        (-F.col("longest.shorter")).alias("period"), F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
