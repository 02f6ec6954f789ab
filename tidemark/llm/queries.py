"""Jobs that run the text operators over whole tables: each takes ``(spark, data_dir)`` and returns its report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, html_text, licenses, lm_scoring, mixing, quality, ranked_search, secrets, simhash, toxicity, urls
from tidemark.sources.tables import read_table

# Which sites to read: host, path and verdict.
SITE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# The target mixture: relative weights of text kinds and languages; sources of one language weigh the same.
MIXTURE = {
    "domain": {"short": 1.0, "article": 4.0, "long": 3.0},
    "language": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0},
}
MIXTURE_SHARE = 1.0

# Documents with this score or more are predicted to be toxic.
TOXIC_FROM = 0.7


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names, with the places of the phrases that name them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.licence_scan(documents).select("doc_id", "licences.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the site rules allow each page's URL, and the rule that decides."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return urls.judged(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality ledger of all documents, with the verdicts of the first and the latest policy."""
    entries = quality.ledger(read_table(spark, data_dir, "documents"))
    return entries.withColumns({"base_failed": ~quality.kept(F.col("failed"), 1), "kept": quality.kept(F.col("failed"))})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.main_texts(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents, and how often, make up the target mixture."""
    return mixture(read_table(spark, data_dir, "documents")).drop("text")


def text_kind(text: Column) -> Column:
    """The domain of a text by its length in characters: short, article or long."""
    return F.when(F.length(text) < 1000, "short").when(F.length(text) < 10_000, "article").otherwise("long")


def mixture(documents: DataFrame) -> DataFrame:
    levels = {"domain": text_kind(F.coalesce("text", F.lit(""))), "language": F.col("lang"), "source": F.col("source")}
    return mixing.mix(documents, levels, MIXTURE, MIXTURE_SHARE)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places and kinds of the secrets in every document, without the secrets themselves."""
    found = secrets.secret_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    known = F.filter("spans", lambda s: s["kind"] < len(secrets.KINDS) - 1)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    name = lambda kind: reduce(lambda c, k: c.when(kind == k, secrets.KINDS[k]), range(1, len(secrets.KINDS)), F.when(kind == 0, secrets.KINDS[0]))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s["kind"]), s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items, and how many items."""
    hits = decontamination.passage_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", F.col("n_hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def lm_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score under two language models; every seventh document, by checksum of its id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return lm_scoring.lm_scores(read_table(spark, data_dir, "documents"), held_out)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that are closest in wording to each benchmark item."""
    return ranked_search.ranked(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic; every third document, by checksum of its id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = toxicity.toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), held_out)
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
