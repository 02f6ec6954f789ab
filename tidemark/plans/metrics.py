"""Broker dashboard jobs over the ``metric_samples`` table.

``at`` is the evaluation time. When it is not given, the panels are evaluated
at the newest sample time, read with one aggregate first, so the time filter
still reaches the Parquet scan as a literal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import as_utc
from tidemark.operators import metrics as mx
from tidemark.session import run_folder
from tidemark.sources.tables import read_table, write_table

DEFAULT_RANGE = dt.timedelta(hours=1)
DEFAULT_SELECTION_REGEX = "kafka_server_BrokerTopicMetrics_.*"


def samples_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def newest_sample_time(samples: DataFrame) -> dt.datetime:
    """The newest sample time (one aggregate over the ts column), exact and independent of time zones; 1970 without samples."""
    micros = samples.agg(F.unix_micros(F.max("ts"))).first()[0] or 0
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def _eval_time(samples: DataFrame, at) -> dt.datetime:
    return as_utc(at) if at is not None else newest_sample_time(samples)


def _latest(spark, data_dir, at, lookback, metrics=None) -> DataFrame:
    samples = samples_table(spark, data_dir)
    return mx.latest_samples(samples, F.lit(_eval_time(samples, at)), lookback, metrics)


def latest_samples(spark: SparkSession, data_dir: str, at=None, lookback=mx.DEFAULT_LOOKBACK) -> DataFrame:
    return _latest(spark, data_dir, at, lookback).select(*mx.LABELS, "ts", "value")


def series_selection(spark: SparkSession, data_dir: str, metric_regex: str = DEFAULT_SELECTION_REGEX, matchers=()) -> DataFrame:
    return mx.series_selection(samples_table(spark, data_dir), metric_regex, matchers)


def active_clusters(spark: SparkSession, data_dir: str, at=None, lookback=mx.DEFAULT_LOOKBACK) -> DataFrame:
    return mx.active_clusters(_latest(spark, data_dir, at, lookback, [mx.COUNT]))


def topic_count(spark: SparkSession, data_dir: str, at=None, lookback=mx.DEFAULT_LOOKBACK) -> DataFrame:
    return mx.topic_count(_latest(spark, data_dir, at, lookback, [mx.MESSAGES_IN_TOTAL]))


def series_per_topic(spark: SparkSession, data_dir: str, at=None, lookback=mx.DEFAULT_LOOKBACK) -> DataFrame:
    return mx.series_per_topic(_latest(spark, data_dir, at, lookback, [mx.COUNT]))


def topic_message_total(
    spark: SparkSession, data_dir: str, at=None, lookback=mx.DEFAULT_LOOKBACK, topic: str = mx.DEFAULT_TOPIC
) -> DataFrame:
    return mx.topic_message_total(_latest(spark, data_dir, at, lookback, [mx.COUNT]), topic)


def brokers_online(spark: SparkSession, data_dir: str, at=None, lookback=mx.DEFAULT_LOOKBACK, job: str = mx.DEFAULT_JOB) -> DataFrame:
    return mx.brokers_online(_latest(spark, data_dir, at, lookback, [mx.UP]), job)


def brokers_without_offline(spark: SparkSession, data_dir: str, at=None, lookback=mx.DEFAULT_LOOKBACK) -> DataFrame:
    return mx.brokers_without_offline(_latest(spark, data_dir, at, lookback, [mx.REPLICA_MANAGER]))


def offline_replicas(spark: SparkSession, data_dir: str, at=None, lookback=mx.DEFAULT_LOOKBACK) -> DataFrame:
    return mx.offline_replicas(_latest(spark, data_dir, at, lookback, [mx.REPLICA_MANAGER]))


def messages_in_by_topic(spark: SparkSession, data_dir: str, at=None, lookback=mx.DEFAULT_LOOKBACK) -> DataFrame:
    return mx.messages_in_by_topic(_latest(spark, data_dir, at, lookback, [mx.COUNT]))


def bytes_out_by_topic(spark: SparkSession, data_dir: str, at=None, lookback=mx.DEFAULT_LOOKBACK) -> DataFrame:
    return mx.bytes_out_by_topic(_latest(spark, data_dir, at, lookback, [mx.COUNT]))


def bytes_in_by_topic(spark: SparkSession, data_dir: str, at=None, lookback=mx.DEFAULT_LOOKBACK) -> DataFrame:
    return mx.bytes_in_by_topic(_latest(spark, data_dir, at, lookback, [mx.COUNT]))


def produce_requests_by_broker(spark: SparkSession, data_dir: str, at=None, lookback=mx.DEFAULT_LOOKBACK) -> DataFrame:
    return mx.produce_requests_by_broker(_latest(spark, data_dir, at, lookback, [mx.COUNT]))


def topics_by_messages(spark: SparkSession, data_dir: str, at=None, lookback=mx.DEFAULT_LOOKBACK) -> DataFrame:
    return mx.topics_by_messages(_latest(spark, data_dir, at, lookback, [mx.COUNT]))


def broker_dashboard(
    spark: SparkSession,
    data_dir: str,
    at=None,
    lookback=mx.DEFAULT_LOOKBACK,
    topic: str = mx.DEFAULT_TOPIC,
    job: str = mx.DEFAULT_JOB,
    out_dir: str | None = None,
) -> DataFrame:
    """Evaluate every panel at one time and write one long panel table.

    The metric names and the time window are filtered before the latest
    samples are picked; the latest samples are written once and every panel
    reads them.
    """
    folder = run_folder(spark, "broker-dashboard", out_dir)
    latest = write_table(_latest(spark, data_dir, at, lookback, mx.PANEL_METRICS), f"{folder}/latest")
    return write_table(mx.dashboard_panels(latest, topic, job), f"{folder}/panels")


def dashboard_range(
    spark: SparkSession, data_dir: str, start=None, end=None, step=60, lookback=mx.DEFAULT_LOOKBACK
) -> DataFrame:
    """Messages-in totals per topic at every step of a range (by default the hour before the newest sample)."""
    samples = samples_table(spark, data_dir)
    end_t = _eval_time(samples, end)
    start_t = as_utc(start) if start is not None else end_t - DEFAULT_RANGE
    return mx.messages_in_range(samples, start_t, end_t, step, lookback)


def stale_series(spark: SparkSession, data_dir: str, at=None, threshold="1 hour") -> DataFrame:
    """Series that stopped reporting more than ``threshold`` before the evaluation time."""
    samples = samples_table(spark, data_dir)
    return mx.stale_series(samples, F.lit(_eval_time(samples, at)), threshold)


def series_cardinality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.series_cardinality_estimate(samples_table(spark, data_dir))


def counter_rates(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per-second rate of every broker-topic counter between two times, by default over the whole history."""
    bounds = [as_utc(t) if t is not None else None for t in (start, end)]
    return mx.counter_rates(samples_table(spark, data_dir), *bounds)


def broker_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """When targets were down, or had offline replicas or partitions, and for how long."""
    return mx.broker_incidents(samples_table(spark, data_dir))
