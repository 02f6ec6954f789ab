"""Broker dashboard panels over scraped metric samples.

A series is the set of samples equal in metric, job, cluster, instance, topic
and name (a null label equals another null). A panel reads the newest sample
of each series in ``(at - lookback, at]`` (instant-vector semantics), then
sums or counts. Counters are summed as they are: the panels take no rate.
Picking the newest sample is one partial hash aggregation, so a busy topic
costs no more than its share of rows.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import anchored

LABELS = ["metric", "job", "cluster", "instance", "topic", "name"]
COUNT = "kafka_server_BrokerTopicMetrics_Count"
MESSAGES_IN_TOTAL = "kafka_server_brokertopicmetrics_messagesin_total"
REPLICA_MANAGER = "kafka_server_ReplicaManager_Value"
OFFLINE_REPLICAS = "OfflineReplicaCount"
UP = "up"
DEFAULT_LOOKBACK = "5 minutes"
DEFAULT_TOPIC = "ledger.postings"
DEFAULT_JOB = "broker-jmx"

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def seconds(span) -> int:
    """A duration as whole seconds: a timedelta, a number of seconds or text such as '5 minutes'."""
    if isinstance(span, dt.timedelta):
        return int(span.total_seconds())
    if isinstance(span, (int, float)):
        return int(span)
    m = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day)s?\s*", str(span).lower())
    if not m:
        raise ValueError(f"cannot read duration {span!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def interval(span) -> Column:
    return F.expr(f"INTERVAL {seconds(span)} SECONDS")


def latest_samples(samples: DataFrame, at: Column, lookback=DEFAULT_LOOKBACK, metrics: list[str] | None = None) -> DataFrame:
    """Newest sample of each series within ``(at - lookback, at]``; null values are not samples.

    The metric-name and time filters come first, so they reach the scan.
    """
    rows = samples
    if metrics:
        rows = rows.filter(F.col("metric").isin(*metrics))
    rows = rows.filter((F.col("ts") > at - interval(lookback)) & (F.col("ts") <= at) & F.col("value").isNotNull())
    return rows.groupBy(*LABELS).agg(F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value"))


def stale_series(samples: DataFrame, at: Column, threshold="1 hour") -> DataFrame:
    """Series whose newest sample at or before ``at`` is older than ``threshold`` (stopped exporters).

    Reads the whole history up to ``at`` with one partial aggregation per series.
    """
    rows = samples.filter((F.col("ts") <= at) & F.col("value").isNotNull())
    newest = rows.groupBy(*LABELS).agg(F.max("ts").alias("last_ts"))
    age = (F.unix_micros(at) - F.unix_micros("last_ts")) / F.lit(1_000_000.0)
    return newest.select(*LABELS, "last_ts", age.alias("age_seconds")).filter(F.col("age_seconds") > seconds(threshold))


def label_text(label: str) -> Column:
    """A label's value with an absent (null) label read as the empty string."""
    return F.coalesce(F.col(label), F.lit(""))


def series_selection(samples: DataFrame, metric_regex: str, matchers=()) -> DataFrame:
    """Distinct samples whose metric matches ``metric_regex`` and every (label, op, value) matcher."""
    cond = F.regexp_like(F.col("metric"), anchored(F.lit(metric_regex)))
    for label, op, value in matchers:
        text = label_text(label)
        if op == "=":
            cond = cond & (text == F.lit(value))
        elif op == "!=":
            cond = cond & (text != F.lit(value))
        elif op == "=~":
            cond = cond & F.regexp_like(text, anchored(F.lit(value)))
        elif op == "!~":
            cond = cond & ~F.regexp_like(text, anchored(F.lit(value)))
        else:
            raise ValueError(f"unknown matcher operator {op!r}")
    return samples.filter(cond).distinct()


def _one_row(rows: DataFrame, value: Column, alias: str) -> DataFrame:
    """A single-value panel: one row, or none when no series matched."""
    return rows.agg(value.alias(alias), F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 0).select(alias)


def _broker_topic(latest: DataFrame, name: str | None = None) -> DataFrame:
    rows = latest.filter(F.col("metric") == COUNT)
    return rows.filter(F.col("name") == name) if name is not None else rows


def active_clusters(latest: DataFrame) -> DataFrame:
    return _one_row(_broker_topic(latest), F.count_distinct(label_text("cluster")), "n_clusters")


def topic_count(latest: DataFrame) -> DataFrame:
    rows = latest.filter(F.col("metric") == MESSAGES_IN_TOTAL)
    return _one_row(rows, F.count_distinct(label_text("topic")) - 1, "n_topics")


def series_per_topic(latest: DataFrame) -> DataFrame:
    return _broker_topic(latest).groupBy("topic").agg(F.count(F.lit(1)).alias("n_series"))


def topic_message_total(latest: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    rows = _broker_topic(latest, "MessagesInPerSec").filter(F.col("topic") == topic)
    return _one_row(rows, F.sum("value"), "total")


def brokers_online(latest: DataFrame, job: str = DEFAULT_JOB) -> DataFrame:
    rows = latest.filter((F.col("metric") == UP) & (F.col("job") == job) & (F.col("value") == 1))
    return _one_row(rows, F.count(F.lit(1)), "n_up")


def _offline(latest: DataFrame) -> DataFrame:
    return latest.filter((F.col("metric") == REPLICA_MANAGER) & (F.col("name") == OFFLINE_REPLICAS))


def brokers_without_offline(latest: DataFrame) -> DataFrame:
    return _one_row(_offline(latest).filter(F.col("value") == 0), F.count_distinct("instance"), "n_instances")


def offline_replicas(latest: DataFrame) -> DataFrame:
    return _one_row(_offline(latest), F.sum("value"), "total")


def total_by_topic(latest: DataFrame, name: str) -> DataFrame:
    """Counter totals per non-empty topic for one broker-topic counter name."""
    rows = _broker_topic(latest, name).filter(F.col("topic").isNotNull() & (F.col("topic") != ""))
    return rows.groupBy("topic").agg(F.sum("value").alias("total"))


def messages_in_by_topic(latest: DataFrame) -> DataFrame:
    return total_by_topic(latest, "MessagesInPerSec")


def bytes_out_by_topic(latest: DataFrame) -> DataFrame:
    return total_by_topic(latest, "BytesOutPerSec")


def bytes_in_by_topic(latest: DataFrame) -> DataFrame:
    return total_by_topic(latest, "BytesInPerSec")


def produce_requests_by_broker(latest: DataFrame) -> DataFrame:
    rows = _broker_topic(latest, "TotalProduceRequestsPerSec")
    return rows.groupBy("instance").agg(F.sum("value").alias("total"))


def topics_by_messages(latest: DataFrame) -> DataFrame:
    """Messages-in totals per topic (the no-topic group kept), ranked ascending with NaN last.

    The ranking window sees one row per topic, so its single partition is small.
    """
    totals = _broker_topic(latest, "MessagesInPerSec").groupBy("topic").agg(F.sum("value").alias("total"))
    w = Window.orderBy(F.col("total").asc(), F.col("topic").asc_nulls_first())
    return totals.select("topic", "total", F.row_number().over(w).cast("int").alias("rank"))


PANEL_METRICS = [COUNT, MESSAGES_IN_TOTAL, REPLICA_MANAGER, UP]


def dashboard_panels(latest: DataFrame, topic: str = DEFAULT_TOPIC, job: str = DEFAULT_JOB) -> DataFrame:
    """Every panel as rows of (panel, label, value): label is the group value, null for single values."""
    none = F.lit(None).cast("string")
    parts = [
        ("active_clusters", active_clusters(latest), none, "n_clusters"),
        ("topic_count", topic_count(latest), none, "n_topics"),
        ("series_per_topic", series_per_topic(latest), F.col("topic"), "n_series"),
        ("topic_message_total", topic_message_total(latest, topic), none, "total"),
        ("brokers_online", brokers_online(latest, job), none, "n_up"),
        ("brokers_without_offline", brokers_without_offline(latest), none, "n_instances"),
        ("offline_replicas", offline_replicas(latest), none, "total"),
        ("messages_in_by_topic", messages_in_by_topic(latest), F.col("topic"), "total"),
        ("bytes_out_by_topic", bytes_out_by_topic(latest), F.col("topic"), "total"),
        ("bytes_in_by_topic", bytes_in_by_topic(latest), F.col("topic"), "total"),
        ("produce_requests_by_broker", produce_requests_by_broker(latest), F.col("instance"), "total"),
        ("topics_by_messages", topics_by_messages(latest), F.col("topic"), "total"),
    ]
    frames = [
        df.select(F.lit(panel).alias("panel"), label.alias("label"), F.col(value).cast("double").alias("value"))
        for panel, df, label, value in parts
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def messages_in_range(samples: DataFrame, start: dt.datetime, end: dt.datetime, step=60, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """Per-topic messages-in totals at every step ``start, start + step, ... <= end``.

    A sample can be the newest of its series at step t only when
    ts <= t < ts + lookback, so each sample is expanded to those steps (at
    most lookback / step + 1 of them) and the newest sample per (series,
    step) is picked by a partial hash aggregation. No window sorts a series,
    so a series of any size is split across tasks, and dense series collapse
    map-side before the shuffle.
    """
    step_us = seconds(step) * 1_000_000
    look_us = seconds(lookback) * 1_000_000
    start_us = int(start.timestamp() * 1_000_000)
    k_max = int((end.timestamp() * 1_000_000 - start_us) // step_us)
    rows = samples.filter(
        (F.col("metric") == COUNT)
        & (F.col("name") == "MessagesInPerSec")
        & F.col("topic").isNotNull()
        & (F.col("topic") != "")
        & F.col("value").isNotNull()
        & (F.col("ts") > F.lit(start) - interval(lookback))
        & (F.col("ts") <= F.lit(end))
    )
    us = F.unix_micros("ts")

    def ceil_steps(offset: Column) -> Column:
        return F.when(offset <= 0, F.lit(0)).otherwise(F.floor((offset + F.lit(step_us - 1)) / F.lit(step_us)))

    lo = ceil_steps(us - F.lit(start_us))
    hi = F.least(ceil_steps(us + F.lit(look_us - start_us)), F.lit(k_max + 1))
    spans = rows.select(*LABELS, "ts", "value", lo.cast("long").alias("lo"), hi.cast("long").alias("hi")).filter(
        F.col("hi") > F.col("lo")
    )
    steps = spans.select(*LABELS, "ts", "value", F.explode(F.sequence("lo", F.col("hi") - 1)).alias("k"))
    newest = steps.groupBy(*LABELS, "k").agg(F.max_by("value", "ts").alias("value"))
    return newest.groupBy("k", "topic").agg(F.sum("value").alias("total")).select(
        F.timestamp_micros(F.lit(start_us) + F.col("k") * F.lit(step_us)).alias("t"), "topic", "total"
    )


def series_key() -> Column:
    """Text that identifies a series, with null labels kept apart from empty ones."""
    return F.concat_ws("\u0001", *[F.coalesce(F.col(c), F.lit("\u0002")) for c in LABELS])


def series_cardinality_estimate(samples: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct series per (metric, cluster) over all samples, in one pass.

    Every task keeps one sketch per group. A sketch of ``2 ** sketch_bits``
    counters counts small groups exactly and large ones within about 1%.
    """
    sketch = F.hll_sketch_agg(series_key(), sketch_bits)
    return samples.groupBy("metric", "cluster").agg(F.hll_sketch_estimate(sketch).alias("n_series"))


def counter_rates(samples: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None, slice_seconds: int = 21_600) -> DataFrame:
    """Increase and per-second rate of every broker-topic counter over ``(start, end]``, resets included.

    A value below the one before it is a reset: the counter began again at
    zero. Null, NaN and infinite values are not samples; repeated samples count
    once; series with one sample have no row. A series is cut into time slices
    that are summed up on their own and then joined at their ends, so a long
    history is no single task's work.
    """
    rows = samples.where((F.col("metric") == COUNT) & F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf")))
    if start is not None:
        rows = rows.where(F.col("ts") > F.lit(start))
    if end is not None:
        rows = rows.where(F.col("ts") <= F.lit(end))
    labels = [c for c in LABELS if c != "metric"]
    cut = F.floor(F.unix_micros("ts") / (slice_seconds * 1_000_000)).alias("slice")
    points = rows.groupBy(*labels, cut, "ts").agg(F.max("value").alias("value"))

    def step(value: Column, before: Column) -> list[Column]:
        fell = value < before
        return [F.when(fell, value).otherwise(F.coalesce(value - before, F.lit(0.0))), F.when(fell, 1).otherwise(0)]

    before = F.lag("value").over(Window.partitionBy(*labels, "slice").orderBy("ts"))
    grown, fell = step(F.col("value"), F.col("before"))
    end_of = lambda f: f(F.struct("ts", "value"))
    slices = points.withColumn("before", before).groupBy(*labels, "slice").agg(
        F.count("*").alias("n"), F.sum(grown).alias("grown"), F.sum(fell).alias("fell"), end_of(F.min).alias("first"), end_of(F.max).alias("last")
    )
    joint = F.lag("last").over(Window.partitionBy(*labels).orderBy("slice"))["value"]
    grown_between, fell_between = step(F.col("first.value"), F.col("joint"))
    whole = slices.withColumn("joint", joint).groupBy(*labels).agg(
        F.sum("n").alias("n_samples"), F.sum(F.col("fell") + fell_between).cast("long").alias("n_resets"),
        F.sum(F.col("grown") + grown_between).alias("increase"),
        ((F.unix_micros(F.max("last.ts")) - F.unix_micros(F.min("first.ts"))) / 1_000_000).alias("span"),
    )
    return whole.where("n_samples > 1").select(*labels, "n_samples", "n_resets", "increase", (F.col("increase") / F.col("span")).alias("per_second"))


# Series that are watched for incidents: metric, name (any if null), and whether a value is bad.
WATCHED = (
    (UP, None, lambda value: value == 0),
    (REPLICA_MANAGER, OFFLINE_REPLICAS, lambda value: value > 0),
    ("kafka_controller_KafkaController_Value", "OfflinePartitionsCount", lambda value: value > 0),
)


def broker_incidents(samples: DataFrame) -> DataFrame:
    """One row per run of bad samples of a watched series, from its first bad sample to the next good one.

    ``ended_at`` is null while no good sample has followed. Null and NaN values
    are ignored, and repeated samples count once. Only samples at which a
    series turns good or bad, found slice by slice, are ordered as a whole.
    """
    bad = F.lit(None).cast("boolean")
    for metric, name, is_bad in WATCHED:
        here = (F.col("metric") == metric) & (F.lit(True) if name is None else F.col("name") == name)
        bad = F.when(here, is_bad(F.col("value"))).otherwise(bad)
    known = samples.where(F.col("metric").isin([m for m, _, _ in WATCHED]) & F.col("value").isNotNull() & ~F.isnan("value"))
    points = known.withColumn("bad", bad).where("bad is not null").groupBy(*LABELS, F.to_date("ts").alias("day"), "ts").agg(
        F.max("value").alias("value"), F.max("bad").alias("bad")
    )
    daily = Window.partitionBy(*LABELS, "day").orderBy("ts")
    marked = points.withColumn("turn", F.when(F.col("bad") == F.lag("bad").over(daily), 0).otherwise(1))
    runs = marked.withColumn("run", F.sum("turn").over(daily)).groupBy(*LABELS, "day", "run", "bad").agg(
        F.min("ts").alias("ts"), F.count("*").alias("n"), F.max("value").alias("worst")
    )
    series = Window.partitionBy(*LABELS).orderBy("ts")
    good_after = F.min(F.when(~F.col("bad"), F.col("ts"))).over(series.rowsBetween(1, Window.unboundedFollowing))
    return (
        runs.withColumn("ended_at", good_after).where("bad")
        .groupBy(*LABELS, "ended_at").agg(F.min("ts").alias("started_at"), F.sum("n").alias("n_samples"), F.max("worst").alias("worst"))
        .select(*LABELS, "started_at", "ended_at", "n_samples", "worst")
    )
