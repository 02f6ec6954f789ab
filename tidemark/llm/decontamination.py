"""Finding passages of test items in training documents by winnowed fingerprints.

Words are hashed in grams of ``gram`` words, and of every ``span - gram + 1``
neighbouring grams the one with the smallest hash is kept as a fingerprint.
Two texts that share ``span`` consecutive words therefore keep the same
fingerprint in that passage. Fingerprints of documents and items are joined,
and every match is extended word by word to both sides: a match counts when at
least ``span`` words agree. An item of fewer words counts as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import saved
from tidemark.llm.words import ALPHANUMERIC, Words, hash_bitmap, in_bitmap, mixed, word_hashes, word_runs

SPAN = 10
GRAM = 5
# Size of the bitmap of item fingerprints that every document task holds (512 KB).
SLOTS = 1 << 22

PRINTS = (
    "n_words long, prints array<struct<size: int, hash: long, at: int, "
    "before: array<string>, gram: array<string>, after: array<string>>>"
)


def _gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(0x2545F4914F6CDD1D) + hashes[k : k + n]
    return mixed(total)


def _kept_grams(words: Words, hashes: np.ndarray, size: int, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the fingerprints for items of ``size`` words (``span`` for all longer ones)."""
    width, window = (gram, span - gram + 1) if size == span else (size, 1)
    grams = _gram_hashes(hashes, width)
    n = len(grams) - window + 1
    if n <= 0:
        return np.empty(0, dtype=np.int64), grams[:0]
    last = np.repeat(words.first[1:], words.counts)[:n]
    least, place = grams[:n].copy(), np.zeros(n, dtype=np.int64)
    for k in range(1, window):
        lower = grams[k : k + n] < least
        least[lower] = grams[k : k + n][lower]
        place[lower] = k
    whole = np.arange(n) + size <= last
    kept = np.unique((np.arange(n) + place)[whole])
    return kept, grams[kept]


def fingerprints(text: Column, sizes: list[int], span: int = SPAN, gram: int = GRAM, bitmap: np.ndarray | None = None) -> Column:
    """``struct(n_words, prints)`` of every text: its fingerprints with the words around them.

    ``sizes`` lists the item lengths to look for, at most ``span``. With a
    ``bitmap``, only fingerprints whose slot is set are returned.
    """
    room = span - gram

    def of_texts(texts: pa.Array) -> pa.Array:
        counts, found, owner = [], [], []
        seen = 0
        for words in word_runs(texts, ALPHANUMERIC):
            hashes = word_hashes(words)
            text_of = words.text_of()
            rows = []
            for size in sizes:
                kept, values = _kept_grams(words, hashes, size, span, gram)
                if bitmap is not None and len(kept):
                    ok = in_bitmap(bitmap, values)
                    kept, values = kept[ok], values[ok]
                width, around = (gram, room) if size == span else (size, 0)
                for p, h in zip(kept.tolist(), values.view(np.int64).tolist()):
                    t = int(text_of[p])
                    low, high = max(int(words.first[t]), p - around), min(int(words.first[t + 1]), p + width + around)
                    near = [words.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(words.start[low:high], words.end[low:high])]
                    rows.append((t, {"size": size, "hash": h, "at": p - int(words.first[t]), "before": near[: p - low],
                                     "gram": near[p - low : p - low + width], "after": near[p - low + width :]}))
            rows.sort(key=lambda r: r[0])
            owner += [seen + t for t, _ in rows]
            found += [r for _, r in rows]
            counts.append(words.counts)
            seen += len(words.counts)
        fields = [pa.field("size", pa.int32()), pa.field("hash", pa.int64()), pa.field("at", pa.int32()),
                  *(pa.field(n, pa.list_(pa.string())) for n in ("before", "gram", "after"))]
        ends = np.searchsorted(np.array(owner, dtype=np.int64), np.arange(len(texts) + 1)).astype(np.int32)
        prints = pa.ListArray.from_arrays(pa.array(ends), pa.array(found, pa.struct(fields)))
        n_words = pa.array(np.concatenate(counts) if counts else np.empty(0), pa.int64())
        return pa.StructArray.from_arrays([n_words, prints], names=["n_words", "prints"])

    return F.arrow_udf(of_texts, PRINTS)(text)


def _agreeing(a: Column, b: Column, room: int) -> Column:
    """How many leading words of two arrays agree."""
    same = F.lit(0)
    for k in range(room, 0, -1):
        here = F.get(a, F.lit(k - 1)) == F.get(b, F.lit(k - 1))
        same = F.when(here, same + 1).otherwise(0)
    return same


def passage_hits(
    documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", span: int = SPAN, gram: int = GRAM, slots: int = SLOTS,
) -> DataFrame:
    """Per document row: ``doc_id, n_words, n_hit`` and ``items``, the sorted ids (as text) of items it shares a passage with.

    ``n_hit`` counts the document's words inside any shared passage. A null or
    empty text has no words and no hits; items without words are never found;
    repeated document rows each get their own result, and repeated items count
    once. Other columns of either table are ignored.
    """
    room = span - gram
    item_rows = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("body"))
    lengths = item_rows.select(F.least(fingerprints(F.col("body"), [])["n_words"], F.lit(span)).alias("size"))
    sizes = sorted(r.size_ for r in lengths.distinct().withColumnRenamed("size", "size_").collect() if r.size_ > 0)
    # An item of fewer than `span` words is looked for as a whole, a longer one window by window.
    own = F.least(F.col("found.n_words"), F.lit(span))
    item_prints = saved(
        item_rows.select("item", fingerprints(F.col("body"), sizes, span, gram).alias("found"))
        .select("item", F.explode(F.filter("found.prints", lambda p: p["size"] == own)).alias("p"))
        .select("item", "p.*")
        .groupBy("size", "hash", "before", "gram", "after")
        .agg(F.collect_set("item").alias("items")),
        "item-fingerprints",
    )
    bitmap = hash_bitmap(item_prints, slots)
    read = saved(
        documents.select(F.col(doc_id).alias("doc"), fingerprints(F.col(text), sizes, span, gram, bitmap).alias("found"))
        .select(F.monotonically_increasing_id().alias("row"), "doc", "found.n_words", "found.prints"),
        "document-fingerprints",
    )
    i, d = item_prints.alias("i"), read.select("row", F.explode("prints").alias("d")).select("row", "d.*").alias("d")
    left = _agreeing(F.reverse("d.before"), F.reverse("i.before"), room)
    right = _agreeing(F.col("d.after"), F.col("i.after"), room)
    passages = (
        d.join(i, (F.col("d.hash") == F.col("i.hash")) & (F.col("d.size") == F.col("i.size")) & (F.col("d.gram") == F.col("i.gram")))
        .select("d.row", "i.items", F.col("d.size").alias("least"), (F.col("d.at") - left).alias("start"),
                (F.col("d.at") + F.size("d.gram") + right).alias("end"))
        .where(F.col("end") - F.col("start") >= F.col("least"))
    )
    covered = F.aggregate(
        F.sort_array(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["upto"]))).alias("n"),
            F.greatest(a["upto"], s["end"]).alias("upto"),
        ),
    )["n"]
    hits = passages.groupBy("row").agg(
        covered.cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    return read.join(hits, "row", "left").select(
        F.col("doc").alias(doc_id), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
