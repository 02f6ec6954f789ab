"""From raw documents to a training mixture: the stages of the text corpus, in order.

Every stage takes ``(spark, docs, sf_dir)`` and returns the documents that the
next stage reads. :func:`run` writes each stage's result to the shared
checkpoint folder and reads it again, so a lost executor costs at most one
stage. All stages but the last return the columns they got, whatever they are
called. Texts without a word fail the first stage; an empty table passes
through all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, quality, secrets, simhash
from tidemark.llm.queries import mixture
from tidemark.llm.tables import saved, spare_prefix
from tidemark.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality policy for training corpora; short texts may stay."""
    ledger = f"{spare_prefix(docs)}quality"
    return quality.measured(docs, into=ledger).where(quality.kept(F.col(ledger)["failed"], quality.CORPUS)).drop(ledger)


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` written with a row number, because ids may be null or repeated, and the name of its column."""
    row = f"{spare_prefix(docs)}row"
    return saved(docs.withColumn(row, F.monotonically_increasing_id()), "corpus-rows"), row


def _without(numbered: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """``numbered`` without the rows whose numbers are in ``dropped``, and without the number.

    The dropped rows are marked as single bits, 64 rows to a number. Spark can
    therefore send them to where the texts are; texts are only exchanged when
    even these marks are too large for that.
    """
    own = spare_prefix(numbered)
    group, marks = f"{own}group", f"{own}marks"
    place = F.col(row).bitwiseAND(63).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    found = saved(dropped.groupBy(F.shiftright(row, 6).alias(group)).agg(F.bit_or(bit).alias(marks)), "corpus-dropped")
    marked = F.call_function("shiftright", F.col(marks), place).bitwiseAND(1) == 1
    joined = numbered.withColumn(group, F.shiftright(row, 6)).join(found, group, "left")
    return joined.where(~F.coalesce(marked, F.lit(False))).drop(row, group, marks)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies (a null id comes last).

    Groups are made of rows, not of ids, so a repeated id does no harm: each group keeps exactly one row.
    """
    numbered, row = _numbered(docs)
    groups = simhash.near_duplicate_groups(numbered, doc_id=row).select(row, F.col("component_id").alias("group"))
    ids = numbered.select(row, F.col("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", row))[row]
    chosen = ids.join(groups, row).groupBy("group").agg(first.alias(row))
    return _without(numbered, row, numbered.select(row).join(chosen, row, "left_anti"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    numbered, row = _numbered(docs)
    hits = decontamination.passage_hits(numbered, read_table(spark, sf_dir, "benchmark"), doc_id=row)
    return _without(numbered, row, hits.where("n_hit > 0").select(row))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret; ``n_chars`` follows the new text."""
    spans = f"{spare_prefix(docs)}spans"
    found = secrets.secret_spans(docs, spans=spans).withColumn("text", secrets.masked(F.col("text"), F.col(spans)))
    changed = F.when(F.size(spans) > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return found.withColumn("n_chars", changed).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The target mixture: documents with the ``epoch`` in which each is taken."""
    return mixture(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
