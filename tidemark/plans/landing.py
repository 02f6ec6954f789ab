"""Landing pre-check jobs over the object listing, the zones and their naming rules.

``as_of`` is a ``yyyyMMdd`` text; when it is not given, the check runs as of
the listing's own date (the UTC date of its newest object).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import broker_state, deliveries
from tidemark.operators import landing as ld
from tidemark.session import run_folder
from tidemark.sources.tables import read_table, write_table


class Landing:
    """The three landing tables of a data folder and the per-file check result."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.files = read_table(spark, data_dir, "landing_files")
        self.zones = read_table(spark, data_dir, "landing_zones")
        self.rules = read_table(spark, data_dir, "naming_rules")

    def listing(self) -> DataFrame:
        return ld.landing_listing(self.files, self.zones)

    def checked(self) -> DataFrame:
        return ld.check_files(self.listing(), self.rules)

    def as_of(self, as_of: str | None) -> Column:
        return ld.as_of_column(self.files, as_of)


def landing_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).listing().select("zone", "object_key", "name", "size_bytes", "last_modified")


def file_rule_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return ld.file_rule_match(Landing(spark, data_dir).checked())


def unmatched_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ld.unmatched_files(Landing(spark, data_dir).checked())


def file_business_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ld.file_business_dates(Landing(spark, data_dir).checked())


def future_dated_files(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    land = Landing(spark, data_dir)
    return ld.future_dated_files(land.checked(), land.as_of(as_of))


def files_by_date(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    land = Landing(spark, data_dir)
    return ld.files_by_date(ld.batches(land.checked(), land.as_of(as_of)))


def complete_batches(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    land = Landing(spark, data_dir)
    return ld.complete_batches(ld.batches(land.checked(), land.as_of(as_of)))


def accepted_batches_in_order(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    land = Landing(spark, data_dir)
    return ld.accepted_batches_in_order(ld.batches(land.checked(), land.as_of(as_of)))


def zone_arrival_lag(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """How long after its business date each batch finished arriving, per zone."""
    land = Landing(spark, data_dir)
    return ld.arrival_lag(land.checked(), land.as_of(as_of))


def zone_file_count(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return ld.zone_file_count(land.zones, land.listing())


def landing_strict_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return ld.strict_gate(land.zones, land.checked())


def landing_precheck_run(spark: SparkSession, data_dir: str, as_of: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Whole pre-check: list, match, date and group; write accepted batches in order and the report."""
    folder = run_folder(spark, "landing-precheck", out_dir)
    land = Landing(spark, data_dir)
    cutoff = land.as_of(as_of)
    checked = write_table(land.checked(), f"{folder}/checked_files", partition_by=None)
    batch = write_table(ld.batches(checked, cutoff), f"{folder}/batches")
    ld.accepted_batches_in_order(batch).repartition("zone").sortWithinPartitions("zone", "batch_no").write.mode(
        "overwrite"
    ).parquet(f"{folder}/accepted_batches")
    return write_table(ld.precheck_report(land.zones, checked, batch, cutoff), f"{folder}/report")


def _day_text(value: str | dt.date) -> str:
    if isinstance(value, dt.date):
        return value.strftime("%Y%m%d")
    return value


def precheck_backfill(
    spark: SparkSession, data_dir: str, start_date: str | None = None, end_date: str | None = None
) -> DataFrame:
    """The daily pre-check for every day from ``start_date`` to ``end_date`` (both ``yyyyMMdd``, inclusive).

    By default the range goes from the day on which the first file arrived,
    before which no daily check could have run, to the listing's own date.
    """
    land = Landing(spark, data_dir)
    checked = land.checked()
    end = F.lit(_day_text(end_date)) if end_date is not None else ld.listing_date(land.files)
    if start_date is not None:
        start = F.lit(_day_text(start_date))
    else:
        start = F.least(ld.first_arrival_date(land.files), end)
    return ld.precheck_backfill(land.zones, checked, start, end)


def feed_delivery_gaps(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Days on which a feed that had delivered before sent no file, as one row per gap."""
    land = Landing(spark, data_dir)
    cutoff = as_of if as_of is not None else ld.read_listing_date(land.files)
    return ld.delivery_gaps(land.checked(), F.lit(cutoff))


def naming_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A naming rule for every shape of name among the files that match no rule of their zone."""
    land = Landing(spark, data_dir)
    unmatched = land.checked().where(F.col("rule").isNull()).join(land.zones.select("zone", "rule_set"), "zone")
    return deliveries.naming_rule_suggestions(unmatched)


def late_delivery_alerts(spark: SparkSession, data_dir: str, slack_hours: float = 24) -> DataFrame:
    """Deliveries that came clearly later than their feed had usually come until then."""
    return deliveries.late_deliveries(Landing(spark, data_dir).checked(), slack_hours)


def broker_state_at_arrival(spark: SparkSession, data_dir: str, lookback="1 day") -> DataFrame:
    """How many monitored targets were up, down or had offline replicas when each landing file arrived."""
    arrived = Landing(spark, data_dir).listing().select("zone", "object_key", "last_modified")
    return broker_state.broker_state_at(arrived, "last_modified", read_table(spark, data_dir, "metric_samples"), lookback)
