"""Reviewing landing feeds: rules for names that match none, and deliveries that came late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The first run of exactly eight digits in a name's shape, with what stands before and after it.
DATED_SHAPE = r"(?s)\A(.*?)(?<!9)9{8}(?!9)(.*)\z"
SPECIAL = r"([\\\[\](){}.*+?^$|])"


def _literal(part: Column) -> Column:
    """A regular expression for a part of a shape: digits where it has a 9, all other characters as they are."""
    return F.replace(F.regexp_replace(part, SPECIAL, r"\\$1"), F.lit("9"), F.lit("[0-9]"))


def naming_rule_suggestions(unmatched: DataFrame) -> DataFrame:
    """One row per rule set and shape of name among unmatched files (``zone, rule_set, name``), with a pattern for that shape.

    The shape is the name with every digit replaced by 9. Group 2 of the
    pattern is the business date; a shape without a run of exactly eight
    digits has no pattern, because a rule must date its files.
    """
    shape = F.translate("name", "012345678", "999999999")
    grouped = unmatched.groupBy("rule_set", shape.alias("shape")).agg(
        F.count("*").alias("n_files"), F.count_distinct("zone").alias("n_zones"), F.min("name").alias("example")
    )
    before, after = (F.regexp_extract("shape", DATED_SHAPE, k) for k in (1, 2))
    pattern = F.when(F.col("shape").rlike(DATED_SHAPE), F.concat(F.lit("("), _literal(before), F.lit(")([0-9]{8})"), _literal(after)))
    return grouped.select("rule_set", "shape", pattern.alias("pattern"), "n_files", "n_zones", "example")


def late_deliveries(checked: DataFrame, slack_hours: float = 24) -> DataFrame:
    """Deliveries whose lag exceeds the usual one of their feed by more than ``slack_hours``.

    A feed is a zone's rule, a delivery all its files of one business date,
    arrived when the first of them did. The usual lag is the median over the
    feed's deliveries that had arrived before, so later files never change an alert.
    A feed has at most one delivery per calendar day, which bounds its window.
    """
    day = F.when(F.col("file_date").rlike(r"\A[0-9]{8}\z"), F.try_to_date("file_date", "yyyyMMdd"))
    dated = checked.where(F.col("rule").isNotNull()).withColumn("day", day).where("day is not null")
    deliveries = dated.groupBy("zone", "rule", "file_date", "day").agg(F.min("last_modified").alias("arrived_at"))
    arrived = F.unix_micros("arrived_at")
    lag = (arrived - F.unix_date("day").cast("long") * 86_400_000_000) / 3_600_000_000
    earlier = Window.partitionBy("zone", "rule").orderBy(arrived).rangeBetween(Window.unboundedPreceding, -1)
    judged = deliveries.withColumn("lag_hours", lag).withColumn("usual_hours", F.percentile("lag_hours", F.lit(0.5)).over(earlier))
    return judged.where(F.col("lag_hours") > F.col("usual_hours") + slack_hours).select("zone", "rule", "file_date", "arrived_at", "lag_hours", "usual_hours")
