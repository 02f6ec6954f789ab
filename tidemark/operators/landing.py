"""Landing pre-check: zone listings, naming rules, business dates and batch completeness.

Files are tied to zones with an equi-join on (bucket, key prefix): each key is
cut at every prefix length that some zone of its bucket uses, so no
non-equi join is needed. Naming rules are tiny and broadcast; the first
matching rule of the zone's ordered rule set is found with a higher-order
``filter`` over the rule array, so matching adds no shuffle. Dates are
``yyyyMMdd`` text and compared as text, as the landing convention defines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import utc_text

# Error text for a file name that matches no naming rule (a format_string template).
UNMATCHED_ERROR = "File '%s' does not match any naming convention."


def listing_date(files: DataFrame) -> Column:
    """The listing's own date as ``yyyyMMdd``: the UTC date of its newest object (a scalar subquery)."""
    return files.select(utc_text(F.max("last_modified"), "yyyyMMdd")).scalar()


def read_listing_date(files: DataFrame) -> str:
    """The listing's own date, read at once; an empty listing is as old as can be."""
    return files.agg(utc_text(F.max("last_modified"), "yyyyMMdd")).first()[0] or "19700101"


def first_arrival_date(files: DataFrame) -> Column:
    """The UTC date of the listing's oldest object as ``yyyyMMdd`` (a scalar subquery)."""
    return files.select(utc_text(F.min("last_modified"), "yyyyMMdd")).scalar()


def as_of_column(files: DataFrame, as_of: str | None) -> Column:
    return F.lit(as_of) if as_of is not None else listing_date(files)


def landing_listing(files: DataFrame, zones: DataFrame) -> DataFrame:
    """Files of every zone with names relative to the zone prefix.

    Folder markers (keys ending in '/') and zones with an empty prefix are
    left out; objects listed twice count once. Carries the zone's rule set and
    expected count for the later checks.
    """
    objects = (
        files.select("bucket", "object_key", "size_bytes", "last_modified")
        .filter(~F.col("object_key").endswith("/"))
        .dropDuplicates(["bucket", "object_key"])
    )
    usable = zones.filter(F.length("prefix") > 0).select("zone", "bucket", "prefix", "rule_set", "expected_count")
    lengths = usable.select("bucket", F.length("prefix").alias("plen")).distinct()
    cut = (
        objects.join(lengths, "bucket")
        .filter(F.length("object_key") >= F.col("plen"))
        .withColumn("prefix", F.substr(F.col("object_key"), F.lit(1), F.col("plen")))
    )
    joined = cut.join(usable, ["bucket", "prefix"])
    return joined.select(
        "zone",
        "object_key",
        F.substr(F.col("object_key"), F.col("plen") + 1).alias("name"),
        "size_bytes",
        "last_modified",
        "rule_set",
        "expected_count",
    )


def check_files(listing: DataFrame, rules: DataFrame) -> DataFrame:
    """Every listed file with its deciding rule (null when none matches) and business date.

    The business date is capture group 2 of the deciding rule, whatever it
    holds. Naming rules are configuration: they are read once, and each becomes
    a literal pattern that Spark compiles once per task.
    """
    known = rules.select("priority", "rule_set", "rule", "pattern").distinct().orderBy("priority", "rule_set", "rule").collect()
    none = F.lit(None).cast("struct<rule: string, priority: int, file_date: string>")
    matches = []
    for r in known:
        whole = rf"\A(?:{r.pattern})\z"
        decided = F.struct(F.lit(r.rule).alias("rule"), F.lit(r.priority).alias("priority"), F.regexp_extract("name", whole, 2).alias("file_date"))
        matches.append(F.when((F.col("rule_set") == r.rule_set) & F.col("name").rlike(whole), decided))
    return listing.withColumn("_m", F.coalesce(*matches, none)).select(
        "zone", "object_key", "name", "last_modified", "expected_count", "_m.rule", "_m.priority", "_m.file_date"
    )


def file_rule_match(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("rule").isNotNull()).select("zone", "name", "rule", "priority")


def unmatched_files(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("rule").isNull()).select(
        "zone", "name", F.format_string(UNMATCHED_ERROR, F.col("name")).alias("error")
    )


def file_business_dates(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("rule").isNotNull()).select("zone", "name", "rule", "file_date")


def future_dated_files(checked: DataFrame, as_of: Column) -> DataFrame:
    return checked.filter(F.col("rule").isNotNull() & (F.col("file_date") > as_of)).select("zone", "name", "file_date")


def batches(checked: DataFrame, as_of: Column | None) -> DataFrame:
    """Matched files grouped by zone and business date (all dates when ``as_of`` is None)."""
    matched = checked.filter(F.col("rule").isNotNull())
    if as_of is not None:
        matched = matched.filter(F.col("file_date") <= as_of)
    grouped = matched.groupBy("zone", "file_date", "expected_count").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.array_sort(F.collect_list("name")).alias("names"),
        F.count_distinct("rule").alias("n_rules"),
    )
    return grouped.withColumn("accepted", F.col("n_files") == F.col("expected_count"))


def arrival_lag(checked: DataFrame, as_of: Column) -> DataFrame:
    """Per zone and business date (matched, not future): first and last arrival, and hours from the date to the last.

    The lag is null when the business date is not a calendar date.
    """
    matched = checked.filter(F.col("rule").isNotNull() & (F.col("file_date") <= as_of))
    per_batch = matched.groupBy("zone", "file_date").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.min("last_modified").alias("first_arrival"),
        F.max("last_modified").alias("last_arrival"),
    )
    # Midnight UTC of the business date, in microseconds; a date carries no time zone.
    day_start_us = F.unix_date(F.try_to_date(F.col("file_date"), "yyyyMMdd")).cast("long") * F.lit(86_400_000_000)
    lag = (F.unix_micros("last_arrival") - day_start_us) / F.lit(3_600_000_000.0)
    return per_batch.select("zone", "file_date", "n_files", "first_arrival", "last_arrival", lag.alias("lag_hours"))


def files_by_date(batch: DataFrame) -> DataFrame:
    return batch.select("zone", "file_date", "n_files", "names")


def complete_batches(batch: DataFrame) -> DataFrame:
    return batch.select("zone", "file_date", "n_files", "expected_count", "n_rules", "accepted")


def accepted_batches_in_order(batch: DataFrame) -> DataFrame:
    """Accepted batches per zone, oldest first, numbered from 1 (one window per zone over its batches)."""
    w = Window.partitionBy("zone").orderBy("file_date")
    return batch.filter("accepted").select(
        "zone", "file_date", F.row_number().over(w).cast("int").alias("batch_no"), "names"
    )


def zone_file_count(zones: DataFrame, listing: DataFrame) -> DataFrame:
    counts = listing.groupBy("zone").agg(F.count(F.lit(1)).alias("_n"))
    return zones.join(counts, "zone", "left").select(
        "zone",
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_files"),
        "expected_count",
        (F.coalesce("_n", F.lit(0)) == F.col("expected_count")).alias("equal"),
    )


def precheck_report(zones: DataFrame, checked: DataFrame, batch: DataFrame, as_of: Column) -> DataFrame:
    """One row per zone: status 206 when any name is unmatched, else 200, with the batch counts."""
    unmatched = F.col("rule").isNull()
    per_file = checked.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(unmatched).alias("n_unmatched"),
        F.array_sort(F.collect_list(F.when(unmatched, F.col("name")))).alias("_bad"),
        F.count_if(~unmatched & (F.col("file_date") > as_of)).alias("n_future"),
    )
    per_batch = batch.groupBy("zone").agg(
        F.count_if("accepted").alias("n_accepted"),
        F.count_if(~F.col("accepted")).alias("n_skipped"),
        F.min(F.when(F.col("accepted"), F.col("file_date"))).alias("first_accepted"),
    )
    joined = zones.select("zone").join(per_file, "zone", "left").join(per_batch, "zone", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "zone",
        F.when(F.coalesce("n_unmatched", zero) > 0, 206).otherwise(200).alias("status"),
        F.coalesce("n_files", zero).alias("n_files"),
        F.coalesce("n_unmatched", zero).alias("n_unmatched"),
        F.transform(
            F.coalesce("_bad", F.array().cast("array<string>")),
            lambda n: F.format_string(UNMATCHED_ERROR, n),
        ).alias("errors"),
        F.coalesce("n_future", zero).alias("n_future"),
        F.coalesce("n_accepted", zero).alias("n_accepted"),
        F.coalesce("n_skipped", zero).alias("n_skipped"),
        "first_accepted",
    )


def strict_gate(zones: DataFrame, checked: DataFrame) -> DataFrame:
    """All-or-nothing gate: the total count must equal the expected count, then every name must match."""
    per_zone = checked.groupBy("zone").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.when(F.col("rule").isNull(), F.col("name"))).alias("_bad")
    )
    joined = zones.select("zone", "expected_count").join(per_zone, "zone", "left")
    n = F.coalesce("_n", F.lit(0)).cast("long")
    mismatch = n != F.col("expected_count")
    reason = F.when(
        mismatch, F.format_string("File count mismatch: Expected %d, Found %d", F.col("expected_count"), n)
    ).when(F.col("_bad").isNotNull(), F.format_string(UNMATCHED_ERROR, F.col("_bad")))
    return joined.select(
        "zone", n.alias("n_files"), "expected_count", (~mismatch & F.col("_bad").isNull()).alias("passed"), reason.alias("reason")
    )


def precheck_backfill(zones: DataFrame, checked: DataFrame, start_date: Column, end_date: Column) -> DataFrame:
    """The daily pre-check for every day of a range and every zone, in one pass over the files.

    A batch's completeness does not depend on the check date, so the result
    for day d is a running count over the zone's batches up to d. The files
    are aggregated once per (zone, business date) (unmatched files under a
    null date); one window per zone then runs over those few rows and the
    days of the range. Files are never joined with days.
    """
    per_date = checked.groupBy("zone", "file_date").agg(
        F.count_if(F.col("rule").isNotNull()).alias("f"),
        F.count_if(F.col("rule").isNull()).alias("bad"),
        F.first("expected_count").alias("expected_count"),
    )
    zone_w = Window.partitionBy("zone")
    batch = per_date.select(
        "zone",
        F.col("file_date").alias("key"),
        F.lit(0).alias("kind"),
        F.when(F.col("file_date").isNotNull() & (F.col("f") == F.col("expected_count")), 1).otherwise(0).alias("a"),
        F.when(F.col("file_date").isNotNull() & (F.col("f") != F.col("expected_count")), 1).otherwise(0).alias("s"),
        F.col("f"),
        F.col("bad"),
    )
    days = zones.select(
        "zone",
        F.explode(
            F.sequence(F.to_date(start_date, "yyyyMMdd"), F.to_date(end_date, "yyyyMMdd"), F.expr("INTERVAL 1 DAY"))
        ).alias("_d"),
    ).select(
        "zone",
        F.date_format("_d", "yyyyMMdd").alias("key"),
        F.lit(1).alias("kind"),
        F.lit(0).alias("a"),
        F.lit(0).alias("s"),
        F.lit(0).cast("long").alias("f"),
        F.lit(0).cast("long").alias("bad"),
    )
    # Unmatched files (null date) sort first and count towards no batch.
    running_w = zone_w.orderBy(F.col("key").asc_nulls_first(), "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dated = F.when(F.col("key").isNotNull(), F.col("f")).otherwise(0)
    running = batch.unionByName(days).select(
        "zone",
        "key",
        "kind",
        F.sum("a").over(running_w).alias("cum_a"),
        F.sum("s").over(running_w).alias("cum_s"),
        F.sum(dated).over(running_w).alias("cum_f"),
        F.sum(dated).over(zone_w).alias("total_f"),
        F.sum("bad").over(zone_w).alias("total_bad"),
    )
    return running.filter(F.col("kind") == 1).select(
        F.col("key").alias("as_of"),
        "zone",
        F.when(F.col("total_bad") > 0, 206).otherwise(200).alias("status"),
        (F.col("total_f") - F.col("cum_f")).cast("long").alias("n_future"),
        F.col("cum_a").cast("long").alias("n_accepted"),
        F.col("cum_s").cast("long").alias("n_skipped"),
    )


def delivery_gaps(checked: DataFrame, as_of: Column) -> DataFrame:
    """Runs of calendar days without a file of a feed (a zone's rule), after its first delivery and up to ``as_of``.

    Files dated after ``as_of`` or on no calendar day are left out. ``is_open``
    marks a run that lasts until ``as_of``.
    """
    date = F.when(F.col("file_date").rlike(r"\A[0-9]{8}\z"), F.try_to_date("file_date", "yyyyMMdd"))
    days = checked.where(F.col("rule").isNotNull() & (F.col("file_date") <= as_of)).select("zone", "rule", date.alias("day"))
    days = days.where("day is not null").distinct()
    feed = Window.partitionBy("zone", "rule")
    last = F.date_add(F.to_date(as_of, "yyyyMMdd"), 1)
    following = F.coalesce(F.lead("day").over(feed.orderBy("day")), last)
    return (
        days.select("*", following.alias("next"), F.count("*").over(feed).alias("n_delivered"), last.alias("end"))
        .where(F.date_diff("next", "day") > 1)
        .select(
            "zone", "rule", F.date_add("day", 1).alias("gap_start"), F.date_sub("next", 1).alias("gap_end"),
            (F.date_diff("next", "day") - 1).alias("n_days"), (F.col("next") == F.col("end")).alias("is_open"), "n_delivered",
        )
    )
