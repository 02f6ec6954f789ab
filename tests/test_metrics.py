"""Dashboard panels: the hand-worked latest-sample case, the range panel and the cardinality estimate."""

import datetime as dt

from pyspark.sql import functions as F

from tests.oracle import compare, duck
from tidemark.operators import metrics as mx

SCHEMA = "ts timestamp, metric string, job string, cluster string, instance string, topic string, name string, value double, received_at timestamp"
C = mx.COUNT


def _t(h, m):
    return dt.datetime(2024, 1, 31, h, m)


def test_latest_sample_per_series(spark):
    rows = [
        (_t(11, 58), C, "j", "k", "b1", "t", "MessagesInPerSec", 10.0, _t(11, 58)),
        (_t(11, 59), C, "j", "k", "b1", "t", "MessagesInPerSec", 15.0, _t(11, 59)),
        (_t(12, 1), C, "j", "k", "b1", "t", "MessagesInPerSec", 99.0, _t(12, 1)),
        (_t(11, 50), C, "j", "k", "b2", "t", "MessagesInPerSec", 7.0, _t(11, 50)),
        (_t(11, 59), C, "j", "k", "b3", "t", "MessagesInPerSec", None, _t(11, 59)),
    ]
    samples = spark.createDataFrame(rows, SCHEMA)
    latest = mx.latest_samples(samples, F.lit(_t(12, 0)), "5 minutes")
    assert [(r.instance, r.value) for r in latest.collect()] == [("b1", 15.0)]
    assert mx.messages_in_by_topic(latest).first().total == 15.0
    assert mx.topic_message_total(latest, "t").first().total == 15.0
    assert mx.offline_replicas(latest).count() == 0


def test_nan_and_null_labels(spark):
    rows = [
        (_t(12, 0), C, "j", None, "b1", None, "MessagesInPerSec", float("nan"), _t(12, 0)),
        (_t(12, 0), C, "j", "k", "b1", "t", "MessagesInPerSec", 1.0, _t(12, 0)),
        (_t(12, 0), C, "j", "k", "b1", "t", "MessagesInPerSec", 1.0, _t(12, 0)),
    ]
    latest = mx.latest_samples(spark.createDataFrame(rows, SCHEMA), F.lit(_t(12, 0)))
    ranked = [(r.topic, r.rank) for r in mx.topics_by_messages(latest).collect()]
    assert sorted(ranked, key=lambda x: x[1]) == [("t", 1), (None, 2)]
    assert mx.active_clusters(latest).first().n_clusters == 2


def test_range_panel_equals_brute_force(spark, data_root):
    path = f"{data_root}/sf0.01"
    samples = spark.read.parquet(f"{path}/metric_samples.parquet")
    start, end = dt.datetime(2026, 3, 3, 0, 0, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 3, 6, 0, tzinfo=dt.timezone.utc)
    got = mx.messages_in_range(samples, start, end, step=300, lookback="30 minutes")
    sql = """WITH steps AS (SELECT t FROM range(TIMESTAMPTZ '2026-03-03 00:00:00+00', TIMESTAMPTZ '2026-03-03 06:00:01+00', INTERVAL 300 SECOND) r(t)),
    rows AS (SELECT * FROM metric_samples WHERE metric = 'kafka_server_BrokerTopicMetrics_Count' AND name = 'MessagesInPerSec'
             AND topic IS NOT NULL AND topic <> '' AND value IS NOT NULL),
    latest AS (SELECT s.t, r.metric, r.job, r.cluster, r.instance, r.topic, r.name, arg_max(r.value, r.ts) AS value
               FROM steps s JOIN rows r ON r.ts > s.t - INTERVAL 30 MINUTE AND r.ts <= s.t GROUP BY ALL)
    SELECT t, topic, sum(value) AS total FROM latest GROUP BY t, topic"""
    assert got.count() > 0
    assert compare(got, duck(path), sql) is None


def test_wide_lookback_panels_match_sql(spark, data_root):
    path = f"{data_root}/sf0.01"
    samples = spark.read.parquet(f"{path}/metric_samples.parquet")
    at = dt.datetime(2026, 3, 5, 12, 0, tzinfo=dt.timezone.utc)
    latest = mx.latest_samples(samples, F.lit(at), "6 hours")
    assert mx.brokers_online(latest).count() == 1
    sql = """SELECT instance, sum(value) AS total FROM (
      SELECT instance, arg_max(value, ts) AS value FROM metric_samples
      WHERE value IS NOT NULL AND metric = 'kafka_server_BrokerTopicMetrics_Count' AND name = 'TotalProduceRequestsPerSec'
        AND ts > TIMESTAMPTZ '2026-03-05 06:00:00+00' AND ts <= TIMESTAMPTZ '2026-03-05 12:00:00+00'
      GROUP BY metric, job, cluster, instance, topic, name) GROUP BY instance"""
    assert compare(mx.produce_requests_by_broker(latest), duck(path), sql) is None


def test_cardinality_estimate_is_exact_for_small_groups_and_close_for_large(spark):
    big = spark.range(20000).select(
        F.lit("m").alias("metric"), F.lit("j").alias("job"), F.lit("c").alias("cluster"),
        F.concat(F.lit("i"), F.col("id").cast("string")).alias("instance"), F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("string").alias("name"),
    )
    small = spark.range(300).select(
        F.lit("m").alias("metric"), F.lit("j").alias("job"), F.lit(None).cast("string").alias("cluster"),
        F.lit("i").alias("instance"), F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.lit("")).alias("topic"),
        (F.col("id") % 37).cast("string").alias("name"),
    )
    got = {(r.cluster): r.n_series for r in mx.series_cardinality_estimate(big.unionByName(small)).collect()}
    assert got[None] == 74
    assert abs(got["c"] - 20000) / 20000 <= 0.05


def test_series_selection_matchers(spark, data_root):
    path = f"{data_root}/odd"
    samples = spark.read.parquet(f"{path}/metric_samples.parquet")
    matchers = [("topic", "=~", ".+"), ("name", "!=", "BytesInPerSec"), ("cluster", "!~", "mq-west.*"), ("job", "=", "broker-jmx")]
    got = mx.series_selection(samples, "kafka_server_.*Metrics_Count", matchers)
    sql = """SELECT DISTINCT * FROM metric_samples
    WHERE regexp_full_match(metric, 'kafka_server_.*Metrics_Count')
      AND regexp_full_match(coalesce(topic, ''), '.+')
      AND coalesce(name, '') <> 'BytesInPerSec'
      AND NOT regexp_full_match(coalesce(cluster, ''), 'mq-west.*')
      AND coalesce(job, '') = 'broker-jmx'"""
    assert got.count() > 0
    assert compare(got, duck(path), sql) is None


def test_range_steps_stop_at_the_last_step_before_end(spark):
    utc = dt.timezone.utc
    rows = [
        (dt.datetime(2024, 1, 31, 11, 58), C, "j", "k", "b1", "t", "MessagesInPerSec", 1.0, None),
        (dt.datetime(2024, 1, 31, 12, 2, 30), C, "j", "k", "b1", "t", "MessagesInPerSec", 2.0, None),
        (dt.datetime(2024, 1, 31, 11, 59), C, "j", "k", "b2", "t", "MessagesInPerSec", 10.0, None),
    ]
    samples = spark.createDataFrame([(r[0].replace(tzinfo=utc),) + r[1:] for r in rows], SCHEMA)
    start, end = dt.datetime(2024, 1, 31, 12, 0, tzinfo=utc), dt.datetime(2024, 1, 31, 12, 5, 30, tzinfo=utc)
    got = {r.t.replace(tzinfo=None).strftime("%H:%M"): r.total for r in mx.messages_in_range(samples, start, end, 60, "5 minutes").collect()}
    # b1: 1.0 until 12:02, then 2.0 from 12:03; b2's sample at 11:59 leaves the lookback after 12:03.
    assert got == {"12:00": 11.0, "12:01": 11.0, "12:02": 11.0, "12:03": 12.0, "12:04": 2.0, "12:05": 2.0}


def test_jobs_on_tables_without_rows(spark, data_root, out_dir):
    """Panels, gaps and arrivals of empty tables have no rows, or the row that an empty count calls for."""
    from tidemark.plans import landing, metrics, streams

    for name in ("metric_samples", "landing_files", "landing_zones", "naming_rules"):
        rows = spark.read.parquet(f"{data_root}/odd/{name}.parquet")
        (rows if name == "naming_rules" else rows.limit(0)).write.parquet(f"{out_dir}/{name}.parquet")
    for job in (metrics.latest_samples, metrics.active_clusters, metrics.broker_dashboard, metrics.dashboard_range, metrics.stale_series, metrics.topics_by_messages,
                landing.feed_delivery_gaps, landing.precheck_backfill, landing.late_delivery_alerts, landing.broker_state_at_arrival, streams.landing_arrival_stream):
        assert job(spark, out_dir).count() == 0, job.__name__
