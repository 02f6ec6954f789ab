"""Splitting whole texts into words, as Column expressions and as vectorised byte operations.

Two kinds of word are used. *Alphanumeric* words are runs of ASCII letters,
digits and non-ASCII characters; *spaced* words are runs of anything but ASCII
white space. Only the letters A-Z are lower-cased, so every character keeps
its place. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Texts are handled in runs of about this many bytes, which bounds a Python
# worker's memory; a longer text is a run of its own.
RUN_BYTES = 1 << 20


def spaced_words(text: Column) -> Column:
    """The words of a text between ASCII white space; an empty array for a null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), lambda w: w != "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.translate(text, UPPER, UPPER.lower())


def _byte_class(alphanumeric: bool) -> np.ndarray:
    byte = np.arange(256)
    if alphanumeric:
        return ((byte >= ord("0")) & (byte <= ord("9"))) | ((byte >= ord("a")) & (byte <= ord("z"))) | (byte >= 0x80)
    return ~((byte == 0x20) | ((byte >= 0x09) & (byte <= 0x0D)))


ALPHANUMERIC, SPACED = _byte_class(True), _byte_class(False)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Words:
    """The words of a run of texts: byte places in ``data``, and each text's first word in ``first``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For every word, the number of its text in the run."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def _string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and bytes of a string array, nulls as empty texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return offsets - offsets[0], body


def word_runs(texts: pa.Array, word_bytes: np.ndarray, run_bytes: int = RUN_BYTES, lower: bool = True) -> Iterator[Words]:
    """Split ``texts``, lower-cased unless ``lower`` is false, into words, run by run, in order."""
    if len(texts) == 0:
        return
    offsets, body = _string_buffers(texts)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + run_bytes, side="right")) - 1)
        ends = offsets[at : upto + 1] - offsets[at]
        data = body[offsets[at] : offsets[upto]]
        data = LOWER[data] if lower else data.copy()
        inside = word_bytes[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        # A text's first byte starts a word even when the previous text ends in one.
        edges = ends[(ends > 0) & (ends < len(data))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        start = np.flatnonzero(opens)
        yield Words(data, start, np.flatnonzero(closes) + 1, np.searchsorted(start, ends))
        at = upto


MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (multiply and fold, twice)."""
    for _ in range(2):
        h = (h ^ (h >> np.uint64(31))) * MULTIPLIER
    return h ^ (h >> np.uint64(29))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse, for places below 2**bits."""
    base = 0x100000001B3
    tables = []
    for factor in (base, pow(base, -1, 1 << 64)):
        table = np.full(1 << bits, factor, dtype=np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word: equal words have equal hashes in every process.

    A run is hashed piece by piece, so a very long text needs little memory beside its own bytes.
    """
    hashes = np.empty(len(words.start), dtype=np.uint64)
    at = 0
    while at < len(hashes):
        upto = max(at + 1, int(np.searchsorted(words.end, words.start[at] + RUN_BYTES, side="right")))
        low, high = words.start[at], words.end[upto - 1]
        power, inverse = _powers(max(20, int(high - low).bit_length()))
        total = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum((words.data[low:high].astype(np.uint64) + np.uint64(1)) * power[: high - low], out=total[1:])
        start, end = words.start[at:upto] - low, words.end[at:upto] - low
        hashes[at:upto] = mixed((total[end] - total[start]) * inverse[start])
        at = upto
    return hashes


def hash_bitmap(rows: DataFrame, slots: int) -> np.ndarray:
    """The slots of all values of ``hash`` in ``rows``, gathered by bitwise aggregation; its size is fixed by ``slots`` (a power of two)."""
    slot = F.col("hash").bitwiseAND(F.lit(slots - 1))
    found = rows.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).collect()
    bitmap = np.zeros(slots // 64, dtype=np.int64)
    for row in found:
        bitmap[row.word] = row.bits
    return bitmap.view(np.uint64)


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes fall into a slot of ``bitmap`` that is set: all that were put in, and few others."""
    slot = hashes & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
