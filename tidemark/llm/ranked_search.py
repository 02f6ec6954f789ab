"""Ranked lexical search: the best documents for each of many query texts.

Documents are dealt into shards, each with an inverted index. A word's
postings are cut into compressed blocks, and every list and every block keeps
the most that one of its documents can gain from the word. A query reads a
shard in stretches of documents. Words whose bounds together can't reach the
lowest score among the best documents so far never put a document forward;
for a document that other words put forward, the bound of a block decides
whether the block is worth decompressing. The best documents of all shards are then merged.

A word adds ``weight * (1000000000 * tf div (1000 * tf + 20 * m))``: ``tf`` is
how often the document has it, ``m`` is 50 plus 50 times the document's length
over the mean length, and ``weight`` falls with the number of documents that
have the word. All of it is whole-number arithmetic, so ties are exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import saved
from tidemark.llm.words import ALPHANUMERIC, Words, hash_bitmap, in_bitmap, word_hashes, word_runs

BEST = 50
# A shard is closed at this many documents or postings, which bounds the memory of the task that reads it.
SHARD_DOCUMENTS = 1 << 16
SHARD_POSTINGS = 1 << 21
BLOCK = 128
STRETCH = 4096
# Queries that are answered together in one pass over a shard.
QUERIES = 256
# Size of the bitmap of query words that every indexing task holds (512 KB).
SLOTS = 1 << 22

INDEX = "shard long, term long, n long, top long, ends array<int>, tops array<long>, blocks array<binary>, ids array<long>"


def term_count(text: Column) -> Column:
    """The number of words of every text."""

    def of_texts(texts: pa.Array) -> pa.Array:
        counts = [words.counts for words in word_runs(texts, ALPHANUMERIC)]
        return pa.array(np.concatenate(counts) if counts else np.empty(0), pa.int64())

    return F.arrow_udf(of_texts, "long")(text)


def terms_of(text: Column) -> Column:
    """The hashes of every text's words, repeats included."""

    def of_texts(texts: pa.Array) -> pa.Array:
        hashes, sizes = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
        for words in word_runs(texts, ALPHANUMERIC):
            hashes.append(word_hashes(words))
            sizes.append(words.counts)
        ends = np.cumsum(np.concatenate(sizes)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(hashes).view(np.int64)))

    return F.arrow_udf(of_texts, "array<long>")(text)


class Shard:
    """Documents gathered for one shard of the index, and the postings of their wanted words."""

    def __init__(self) -> None:
        self.ids, self.sizes = [], []
        self.terms, self.places, self.counts = [], [], []
        self.n_documents = self.n_postings = 0

    def add(self, ids: pa.Array, words: Words, wanted: np.ndarray) -> None:
        hashes = word_hashes(words)
        known = in_bitmap(wanted, hashes)
        terms, which = np.unique(hashes[known], return_inverse=True)
        pairs, counts = np.unique(words.text_of()[known] * max(1, len(terms)) + which, return_counts=True)
        self.ids.append(ids)
        self.sizes.append(words.counts)
        self.terms.append(terms[pairs % max(1, len(terms))])
        self.places.append(self.n_documents + pairs // max(1, len(terms)))
        self.counts.append(counts)
        self.n_documents += len(ids)
        self.n_postings += len(pairs)

    def rows(self, number: int, n_documents: int, n_terms: int) -> pa.RecordBatch:
        """The index of the shard: a row with its document ids, smallest first, and a row per word."""
        ids = pa.concat_arrays(self.ids)
        order = pc.sort_indices(ids, null_placement="at_end").to_numpy()
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        terms, places, tf = (np.concatenate(part) for part in (self.terms, self.places, self.counts))
        m = 50 + 50 * np.concatenate(self.sizes).astype(np.int64) * n_documents // max(1, n_terms)
        gain = 1_000_000_000 * tf // (1000 * tf + 20 * m[places])
        by_term = np.lexsort((rank[places], terms))
        terms, places, gain = terms[by_term], rank[places][by_term], gain[by_term]
        first = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])) if len(terms) else np.empty(0, np.int64)
        sizes = np.diff(np.append(first, len(terms)))
        cut = np.flatnonzero((np.arange(len(terms)) - np.repeat(first, sizes)) % BLOCK == 0)
        last = np.append(cut[1:], len(terms))
        blocks = [zlib.compress(np.concatenate([np.diff(places[a:b], prepend=0), gain[a:b]]).astype("<i4").tobytes(), 1) for a, b in zip(cut, last)]
        tops = np.maximum.reduceat(gain, cut) if len(cut) else gain
        # The first row, which has no blocks, holds the document ids.
        lists = pa.array(np.concatenate([[0, 0], np.searchsorted(cut, np.append(first[1:], len(terms)))[: len(first)]]), pa.int32())
        n = len(first) + 1
        columns = [
            pa.array(np.full(n, number)),
            pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(terms[first].view(np.int64), pa.int64())]),
            pa.array(np.append(len(ids), sizes), pa.int64()),
            pa.array(np.append(0, np.maximum.reduceat(gain, first) if len(first) else gain), pa.int64()),
            pa.ListArray.from_arrays(lists, pa.array(places[last - 1] if len(cut) else places, pa.int32())),
            pa.ListArray.from_arrays(lists, pa.array(tops, pa.int64())),
            pa.ListArray.from_arrays(lists, pa.array(blocks, pa.binary())),
            pa.ListArray.from_arrays(pa.array([0] + [len(ids)] * n, pa.int32()), ids.take(pa.array(order))),
        ]
        return pa.RecordBatch.from_arrays(columns, ["shard", "term", "n", "top", "ends", "tops", "blocks", "ids"])


def build_index(documents: DataFrame, n_documents: int, n_terms: int, wanted: np.ndarray) -> DataFrame:
    """The shards' index of the words in ``wanted`` (a bitmap), from the columns ``id`` and ``body``."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = TaskContext.get().partitionId() << 32, Shard()
        for batch in batches:
            at = 0
            for words in word_runs(batch.column(1), ALPHANUMERIC):
                shard.add(batch.column(0).slice(at, len(words.counts)), words, wanted)
                at += len(words.counts)
                if shard.n_documents >= SHARD_DOCUMENTS or shard.n_postings >= SHARD_POSTINGS:
                    yield shard.rows(number, n_documents, n_terms)
                    number, shard = number + 1, Shard()
        if shard.n_documents:
            yield shard.rows(number, n_documents, n_terms)

    return documents.select("id", "body").mapInArrow(of_task, INDEX)


class Postings:
    """A word's postings in one shard: decompressed block by block, when a query first needs them."""

    def __init__(self, weight: int, top: int, ends: np.ndarray, tops: np.ndarray, blocks: list[bytes]) -> None:
        self.bound = weight * top
        self.weight, self.ends, self.tops, self.blocks = weight, ends, tops * weight, blocks
        self.read: dict[int, np.ndarray] = {}

    def block(self, number: int) -> np.ndarray:
        """Two rows: the documents' places in the shard, and what each gains."""
        if number not in self.read:
            values = np.frombuffer(zlib.decompress(self.blocks[number]), "<i4").reshape(2, -1).astype(np.int64)
            self.read[number] = np.stack([np.cumsum(values[0]), values[1] * self.weight])
        return self.read[number]

    def add_all(self, scores: np.ndarray, start: int) -> None:
        """Add the gains of all documents from ``start`` on that ``scores`` has room for."""
        low, high = np.searchsorted(self.ends, [start, start + len(scores) - 1])
        for number in range(low, min(high + 1, len(self.blocks))):
            places, gains = self.block(number)
            a, b = np.searchsorted(places, [start, start + len(scores)])
            scores[places[a:b] - start] += gains[a:b]

    def add_to(self, places: np.ndarray, scores: np.ndarray, others: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Add the gains of the documents at ``places``; documents that can't reach ``floor`` even with ``others`` more are dropped unread."""
        at = np.searchsorted(self.ends, places)
        reach = np.append(self.tops, 0)[at]
        open_ = scores + reach + others >= floor
        places, scores, at = places[open_], scores[open_], at[open_]
        for number in np.unique(at[at < len(self.blocks)]):
            a, b = np.searchsorted(at, [number, number + 1])
            held, gains = self.block(int(number))
            slot = np.minimum(np.searchsorted(held, places[a:b]), len(held) - 1)
            scores[a:b] += np.where(held[slot] == places[a:b], gains[slot], 0)
        return places, scores


def best_of_shard(lists: list[Postings], n_documents: int, best: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``best`` documents for a query of these words; of equal scores the smaller places win."""
    lists = sorted((p for p in lists if p.bound > 0), key=lambda p: p.bound)
    bounds = np.cumsum([p.bound for p in lists])
    top_places, top_scores, floor = np.empty(0, np.int64), np.empty(0, np.int64), 1
    for start in range(0, n_documents, STRETCH):
        # Documents that have only the words before this one can't get among the best.
        essential = int(np.searchsorted(bounds, floor))
        if essential == len(lists):
            break
        scores = np.zeros(min(STRETCH, n_documents - start), np.int64)
        for postings in lists[essential:]:
            postings.add_all(scores, start)
        places = np.flatnonzero(scores)
        places, scores = places + start, scores[places]
        for k in range(essential - 1, -1, -1):
            places, scores = lists[k].add_to(places, scores, int(bounds[k - 1]) if k else 0, floor)
        top_places, top_scores = np.append(top_places, places), np.append(top_scores, scores)
        if len(top_scores) >= best:
            kept = np.lexsort((top_places, -top_scores))[:best]
            top_places, top_scores = top_places[kept], top_scores[kept]
            floor = int(top_scores[-1])
    return top_places, top_scores


def ranked(
    documents: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text",
    best: int = BEST,
) -> DataFrame:
    """Per query the ``best`` documents with a score above zero: ``query_id, rank, doc_id, score``.

    Equal scores rank by ascending ``doc_id`` (a whole number), a null id last.
    Rows of ``queries`` with the same id are one query, and a word counts once
    in it. Null and empty texts have no words: such documents are never found,
    and such queries find nothing. Repeated document rows each take a rank.
    Other columns are ignored.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("body"))
    asked = saved(
        queries.select(F.col(query_id).alias("query"), F.explode(F.array_distinct(terms_of(F.col(query_text)))).alias("hash")).distinct(), "search-terms"
    )
    size = rows.select(term_count(F.col("body")).alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    index = saved(build_index(rows, *size, hash_bitmap(asked, SLOTS)), "search-index")

    held = index.where("term is not null").groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(size[0]) + 2) / (2 * F.col("df") + 1)))
    n_groups = -(-asked.select("query").distinct().count() // QUERIES)
    group = F.pmod(F.xxhash64("query"), F.lit(max(1, n_groups))).alias("group")
    terms = asked.groupBy(F.col("hash").alias("term"), group).agg(F.collect_list(F.struct("query")).alias("queries"))
    weighed = terms.join(held, "term").select("term", "group", "queries", weight.alias("weight"))
    lists = index.where("term is not null").drop("ids").join(weighed, "term")
    shards = index.where("term is null").select("shard", "n", "ids", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(0, n_groups - 1)).cast("long"))).alias("group"))

    id_type = asked.schema["query"].dataType

    def search(table: pa.Table) -> pa.Table:
        of_query: dict = {}
        ids, n = None, 0
        for row in table.select(["term", "n", "top", "ends", "tops", "blocks", "queries", "weight"]).to_pylist():
            if row["term"] is None:
                n = row["n"]
                continue
            postings = Postings(row["weight"], row["top"], np.array(row["ends"]), np.array(row["tops"]), row["blocks"])
            for query in row["queries"]:
                of_query.setdefault(query["query"], []).append(postings)
        ids = pc.list_flatten(table.filter(pc.is_null(table["term"]))["ids"]).combine_chunks()
        found = [(query, *best_of_shard(lists, n, best)) for query, lists in of_query.items()]
        places = np.concatenate([np.empty(0, np.int64), *(p for _, p, _ in found)])
        scores = np.concatenate([np.empty(0, np.int64), *(s for _, _, s in found)])
        queries_ = [query for query, p, _ in found for _ in range(len(p))]
        kind = table.schema.field("queries").type.value_type.field("query").type
        return pa.table({"query": pa.array(queries_, kind), "id": ids.take(pa.array(places)), "score": pa.array(scores)})

    best_by_shard = (
        lists.unionByName(shards, allowMissingColumns=True).groupBy("shard", "group")
        .applyInArrow(search, f"query {id_type.simpleString()}, id long, score long")
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return best_by_shard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        F.col("query").alias(query_id), "rank", F.col("id").alias(doc_id), "score"
    )
