"""Allow and block rules for URLs, by host suffix and path prefix.

A URL is expanded into every host suffix joined with every directory prefix of
its path, as far as any rule reaches. Expressions and rules meet in an
equi-join on a short prefix of their digests; full digests confirm a match,
and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import saved, spare_prefix
from tidemark.llm.words import lower_ascii

# Digits of the SHA-256 digest that the join compares first.
PREFIX_DIGITS = 8


ADDED = ("host", "path", "rule", "verdict")


def url_host(url: Column) -> Column:
    """The lower-cased text after the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without ``://``."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """The text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def _suffixes(labels: Column, most: int) -> Column:
    """The last one to ``most`` labels of a host, joined again."""
    return F.transform(F.sequence(F.lit(1), F.least(F.lit(most), F.size(labels))), lambda n: F.array_join(F.slice(labels, -n, n), "."))


def _prefixes(parts: Column) -> Column:
    """Every folder that a path split at slashes lies in, from the root down."""
    return F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))


def judged(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    ``rules`` has ``host``, ``path`` (starting and ending in ``/``) and
    ``verdict``. A rule fits its host and all subdomains when the URL's path
    starts with the rule's path. Among fitting rules the longest wins; of two
    equally long ones the one with the longer host, then ``block``. Without a
    fitting rule ``rule`` is null and the verdict is ``default``. Null URLs and
    those without ``://`` have an empty host and path. Repeated rules count
    once; other columns and repeated rows stay.
    """
    known = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")).where(
        F.when(F.col("path").rlike(r"\A/(.*/)?\z"), True).otherwise(F.raise_error(F.concat(F.lit("a rule's path must start and end with /: "), F.coalesce("path", F.lit("null")))))
    ).withColumn("digest", F.sha2(F.concat("rule_host", "rule_path"), 256))
    # No rule reaches beyond these many host labels and path folders, so longer expressions need not be made.
    reach = known.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")) - 1)).first()
    labels, depth = reach[0] or 1, reach[1] or 1
    own = spare_prefix(pages)
    folder, decision = f"{own}folder", f"{own}decision"
    placed = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).withColumn(
        folder, F.regexp_extract("path", rf"(?s)\A/(?:[^/]*/){{0,{depth - 1}}}", 0)
    )
    expressions = (
        placed.where((F.col("host") != "") & (F.col(folder) != "")).select("host", folder).distinct()
        .withColumn("suffix", F.explode(_suffixes(F.split("host", r"\."), labels)))
        .withColumn("prefix", F.explode(_prefixes(F.split(folder, "/"))))
        .withColumn("expression_digest", F.sha2(F.concat("suffix", "prefix"), 256))
    )
    short = lambda digest: F.substring(digest, 1, PREFIX_DIGITS)
    fitting = expressions.join(known, (short("expression_digest") == short("digest")) & (F.col("expression_digest") == F.col("digest")))
    name = F.concat("rule_host", "rule_path")
    strength = F.struct(F.length(name), F.length("rule_host"), F.col("rule_verdict") == "block", name)
    deciding = saved(
        fitting.groupBy("host", folder).agg(F.max_by(F.struct(name.alias("rule"), F.col("rule_verdict").alias("verdict")), strength).alias(decision)),
        "url-decisions",
    )
    return (
        placed.join(deciding, ["host", folder], "left")
        .withColumns({"rule": F.col(decision)["rule"], "verdict": F.coalesce(F.col(decision)["verdict"], F.lit(default))})
        .select(*[c for c in pages.columns if c not in ADDED], *ADDED)
    )
