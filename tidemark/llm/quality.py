"""Quality rules for documents, kept as a ledger of measurements and failure bits.

Every rule is evaluated once per text. The ledger stores the measurements and
one bit per failed rule, so a policy (the set of rules that reject) can be
changed, replayed or compared without reading the texts again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import spare_prefix
from tidemark.llm.words import spaced_words


@dataclass(frozen=True)
class Rule:
    """A named rule: its bit in the ledger and the condition, over the measurements, under which a text fails it."""

    name: str
    bit: int
    fails: Callable[[Column], Column]


# The bits are part of stored ledgers: never reuse or renumber them.
RULES = (
    Rule("few_words", 0, lambda q: q["n_words"] < 50),
    Rule("repeated_phrases", 1, lambda q: 100 * q["n_repeat_words"] > 50 * q["n_words"]),
    Rule("symbols", 2, lambda q: 10 * q["n_symbols"] > 3 * q["n_words"]),
    Rule("repeated_lines", 3, lambda q: (q["n_lines"] >= 4) & (2 * q["n_dup_lines"] > q["n_lines"])),
    Rule("word_length", 4, lambda q: (q["word_chars"] < 2 * q["n_words"]) | (q["word_chars"] > 20 * q["n_words"])),
    Rule("exclamations", 5, lambda q: 10 * q["n_exclamations"] > 3 * q["n_words"]),
    Rule("no_words", 6, lambda q: q["n_words"] == 0),
)

# Versioned policies: the names of the rules that reject a document.
POLICIES = {
    1: ("few_words", "repeated_phrases"),
    2: ("few_words", "repeated_phrases", "symbols", "repeated_lines", "word_length", "exclamations"),
    # For training corpora, where a short text is as good as a long one.
    3: ("no_words", "repeated_phrases", "symbols", "repeated_lines", "word_length", "exclamations"),
}
LATEST = 2
CORPUS = 3

# A window's place takes the low 30 bits of a sort key: a text of 2 GB has fewer words.
PLACE_BITS = 30


def policy_mask(version: int = LATEST) -> int:
    """The failure bits that reject a document under a policy."""
    return sum(1 << rule.bit for rule in RULES if rule.name in POLICIES[version])


def _window_keys(words: Column) -> Column:
    """One sorted key per three-word window: its hash, then its place in the text.

    Windows with equal words end up side by side.
    """
    places = F.sequence(F.lit(0), F.size(words) - 3)
    key = lambda i: F.shiftleft(F.xxhash64(*[F.get(words, i + k) for k in range(3)]), PLACE_BITS).bitwiseOR(i.cast("long"))
    return F.when(F.size(words) > 3, F.sort_array(F.transform(places, key))).otherwise(F.array().cast("array<bigint>"))


def measured(documents: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """``documents`` with a struct column ``into``: the measurements and ``failed``, the bits of the failed rules.

    Measurements (all long): ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_exclamations``, ``n_lines``
    (lines with a word), ``n_dup_lines`` (those equal to an earlier line) and
    ``n_repeat_words`` (words inside three-word windows that occur twice or
    more). A null, empty or blank text measures zero and fails ``few_words`` and
    ``no_words``.
    Other columns and repeated rows stay; a column named ``into`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    same = lambda a, b: F.shiftright(a, PLACE_BITS) == F.shiftright(b, PLACE_BITS)
    place = lambda key: key.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
    equal = lambda a, b: a["words"] == b["words"]
    own = spare_prefix(documents)
    words, lines, keys, twice, windows, repeats = (own + name for name in ("words", "lines", "keys", "twice", "windows", "repeats"))
    steps = {
        words: spaced_words(F.col(text)),
        lines: F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
        keys: _window_keys(F.col(words)),
        # Windows whose hashes repeat, with their words, then those whose words do.
        twice: F.filter(keys, lambda k, i: same(k, F.get(keys, i - 1)) | same(k, F.get(keys, i + 1))),
        windows: F.sort_array(F.transform(twice, lambda k: F.struct(F.slice(words, place(k) + 1, 3).alias("words"), place(k).alias("place")))),
        repeats: F.filter(windows, lambda w, i: equal(w, F.get(windows, i - 1)) | equal(w, F.get(windows, i + 1))),
    }
    covered = F.aggregate(
        F.sort_array(F.transform(repeats, lambda w: w["place"])),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, p: F.struct((a["n"] + p + 3 - F.greatest(p, a["upto"])).alias("n"), (p + 3).alias("upto")),
    )["n"]
    measures = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")),
        "n_exclamations": F.regexp_count(body, F.lit("!")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": covered,
    }
    for name, step in steps.items():
        documents = documents.withColumn(name, step)
    measure = F.struct(*[m.cast("long").alias(name) for name, m in measures.items()])
    # A generated column keeps later filters above it; pushed below, they would repeat every step for each use.
    documents = documents.withColumn(into, F.explode(F.array(measure))).drop(*steps)
    failed = F.aggregate(
        F.array(*[F.when(rule.fails(F.col(into)), F.lit(1 << rule.bit)).otherwise(F.lit(0)) for rule in RULES]),
        F.lit(0), lambda bits, bit: bits.bitwiseOR(bit),
    )
    return documents.withColumn(into, F.col(into).withField("failed", failed.cast("long")))


def ledger(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row: its id, the measurements and the failure bits of :func:`measured`."""
    return measured(documents.select(F.col(doc_id), F.col(text).alias("_text")), "_text", "_quality").select(doc_id, "_quality.*")


def kept(failed: Column, version: int = LATEST) -> Column:
    """True where a policy accepts a text with these failure bits."""
    return failed.bitwiseAND(F.lit(policy_mask(version))) == 0


def ablations(entries: DataFrame, version: int = LATEST) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only this rule rejects.

    Rows are first counted per combination of failure bits, so the result needs
    no second look at documents. An empty ledger gives no rows.
    """
    patterns = entries.groupBy(F.col("failed").bitwiseAND(F.lit(policy_mask(version))).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).alias("bit")) for r in RULES if r.name in POLICIES[version]])
    return (
        patterns.select("bits", "n", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule"),
        )
    )


def policy_change(entries: DataFrame, old: int, new: int) -> DataFrame:
    """``n_rejected_before, n_rejected_after, n_newly_rejected, n_restored`` when one policy replaces another."""
    before, after = ~kept(F.col("failed"), old), ~kept(F.col("failed"), new)
    count = lambda c, name: F.count_if(c).alias(name)
    return entries.agg(
        count(before, "n_rejected_before"), count(after, "n_rejected_after"),
        count(after & ~before, "n_newly_rejected"), count(before & ~after, "n_restored"),
    )
