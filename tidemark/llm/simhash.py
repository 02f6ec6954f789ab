"""Near-duplicate groups of documents by SimHash fingerprints and a byte-position index.

A fingerprint holds, for each of 64 bits, the majority over the hashes of a
text's word shingles. Two fingerprints that differ in at most three bits agree
on at least five of their eight bytes. The index therefore posts every
distinct fingerprint under the bytes at each choice of five places: two
fingerprints meet in a posting exactly when they share the guaranteed number of
positional bytes. Pairs that meet are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.tables import saved
from tidemark.llm.words import SPACED, Words, word_runs

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42


def _joined_words(words: Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The run's words with exactly one space between neighbours, and their new places."""
    data = words.data.copy()
    keep = np.zeros(len(data) + 1, dtype=bool)
    steps = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(steps, words.start, 1)
    np.add.at(steps, words.end, -1)
    inside = np.cumsum(steps[:-1]) > 0
    keep[:-1] = inside
    gap = words.end[words.end < len(data)]
    gap = gap[~inside[gap]]
    data[gap] = 0x20
    keep[gap] = True
    place = np.cumsum(keep[:-1]) - 1
    return data[keep[:-1]].tobytes(), place[words.start], place[words.end - 1] + 1


def _fingerprints(words: Words, size: int) -> np.ndarray:
    body, start, end = _joined_words(words)
    counts = words.counts
    shingles = np.maximum(counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), shingles)
    begins = np.cumsum(shingles) - shingles
    first = words.first[owner] + np.arange(len(owner)) - begins[owner]
    last = np.minimum(first + size, words.first[owner + 1]) - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(body[a:b], HASH_SEED) for a, b in zip(start[first].tolist(), end[last].tolist())])
    out = np.zeros(len(counts), dtype=np.uint64)
    filled = np.flatnonzero(shingles)
    if len(filled):
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, begins[filled], axis=0, dtype=np.int32)
        out[filled] = np.packbits(2 * ones > shingles[filled, None], axis=1).view(">u8")[:, 0]
    return out


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint of every text as a long; zero for a text without words."""

    def of_texts(texts: pa.Array) -> pa.Array:
        runs = [_fingerprints(words, shingle_words) for words in word_runs(texts, SPACED)]
        return pa.array((np.concatenate(runs) if runs else np.empty(0, np.uint64)).view(np.int64))

    return F.arrow_udf(of_texts, "long")(text)


def _linked(postings: Column, max_bits: int) -> Column:
    """Edges that connect the fingerprints of a posting exactly as all its pairs within ``max_bits`` would."""

    def of_postings(rows: pa.Array) -> pa.Array:
        pairs, ends = [], [0]
        for row in rows:
            rest = np.array(row.as_py(), dtype=np.int64).view(np.uint64)
            reached = []
            while len(rest):
                if not reached:
                    reached.append(rest[0])
                    rest = rest[1:]
                here = reached.pop()
                near = np.bitwise_count(rest ^ here) <= max_bits
                reached += list(rest[near])
                pairs += [(int(here.view(np.int64)), int(there)) for there in rest[near].view(np.int64)]
                rest = rest[~near]
            ends.append(len(pairs))
        edge = pa.struct([("a", pa.int64()), ("b", pa.int64())])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array([{"a": a, "b": b} for a, b in pairs], edge))

    return F.arrow_udf(of_postings, "array<struct<a: long, b: long>>")(postings)


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``(a, b)`` among distinct 64-bit fingerprints (column ``print``) that differ in at most ``max_bits`` bits.

    Not every close pair is listed, but two fingerprints are connected by the
    edges exactly when close pairs connect them. ``max_bits`` differing bits
    leave at least ``8 - max_bits`` equal bytes, so postings for every set of
    that many byte places find all close pairs. The fingerprints of a posting
    differ in the other ``max_bits`` bytes only, so it holds at most
    ``256 ** max_bits`` of them however many copies the corpus has.
    """
    places = list(combinations(range(8), 8 - max_bits))
    masks = [sum(0xFF << 8 * place for place in chosen) for chosen in places]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keys = F.array(*[F.struct(F.lit(n).alias("places"), F.col("print").bitwiseAND(F.lit(mask)).alias("bytes")) for n, mask in enumerate(signed)])
    # Each row becomes many postings, so the rows are spread over all tasks first.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    postings = (
        prints.repartition(tasks, "print").select("print", F.explode(keys).alias("key"))
        .groupBy("key.places", "key.bytes")
        .agg(F.collect_list("print").alias("posting"))
        .where(F.size("posting") > 1)
    )
    return postings.select(F.explode(_linked(F.col("posting"), max_bits)).alias("edge")).select("edge.*").distinct()


def near_duplicate_groups(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Per document row: ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits. Null, empty and blank texts have fingerprint
    zero and link like any other; rows with a null id get a result but never
    name a group unless all its ids are null. Repeated rows are kept.
    """
    read = saved(documents.select(F.col(doc_id).alias("id"), simhash(F.col(text), shingle_words).alias("print")), "fingerprints")
    classes = saved(read.groupBy("print").agg(F.min("id").alias("least")), "fingerprint-classes")
    roots = components(links(classes, max_bits))
    rooted = classes.join(roots, classes["print"] == roots["node"], "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups, "root").select("print", "component_id")
    return read.join(named, "print").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
