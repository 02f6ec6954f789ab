"""Counter rates, broker incidents and delivery gaps on hand-worked cases."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import landing as ld
from tidemark.operators import metrics as mx

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "ts timestamp, metric string, job string, cluster string, instance string, topic string, name string, value double"


def samples(spark, metric, name, points):
    """Samples of several series; ``points`` maps an instance to (hours, value) pairs."""
    rows = [(T0 + dt.timedelta(hours=h), metric, "j", None, i, None, name, v) for i, series in points.items() for h, v in series]
    return spark.createDataFrame(rows, SCHEMA)


def test_counter_rates_with_resets_gaps_and_single_samples(spark):
    told = {
        "steady": [(0, 10.0), (1, 20.0), (30, 40.0), (1, 20.0)],
        "reset": [(0, 100.0), (5, 130.0), (7, 4.0), (8, 6.0), (20, 1.0)],
        "single": [(3, 5.0), (3, 5.0)],
        "unusable": [(0, 1.0), (1, float("nan")), (2, float("inf")), (3, None)],
    }
    rates = {r.instance: r for r in mx.counter_rates(samples(spark, mx.COUNT, "BytesInPerSec", told)).collect()}
    assert {k: (r.n_samples, r.n_resets, r.increase) for k, r in rates.items()} == {"steady": (3, 0, 30.0), "reset": (5, 2, 37.0)}
    assert abs(rates["steady"].per_second - 30 / (30 * 3600)) < 1e-12
    cut = mx.counter_rates(samples(spark, mx.COUNT, "x", told), T0, T0 + dt.timedelta(hours=8)).collect()
    assert {r.instance: (r.n_samples, r.increase) for r in cut} == {"reset": (3, 6.0)}


def test_incidents_run_until_the_next_good_sample(spark):
    told = {"a": [(0, 1.0), (1, 0.0), (30, 0.0), (31, None), (60, 0.0), (61, 1.0), (62, 0.0), (62, 0.0)], "b": [(0, 1.0)]}
    offline = samples(spark, mx.REPLICA_MANAGER, mx.OFFLINE_REPLICAS, {"c": [(0, 2.0), (1, 7.0), (2, 0.0)]})
    found = mx.broker_incidents(samples(spark, "up", None, told).union(offline)).collect()
    hours = lambda t: None if t is None else (t.replace(tzinfo=dt.timezone.utc) - T0).total_seconds() / 3600
    assert {(r.instance, hours(r.started_at), hours(r.ended_at), r.n_samples, r.worst) for r in found} == {
        ("a", 1.0, 61.0, 3, 0.0), ("a", 62.0, None, 1, 0.0), ("c", 0.0, 2.0, 2, 7.0),
    }


def test_offline_replicas_add_up_over_brokers(spark):
    told = samples(spark, mx.REPLICA_MANAGER, mx.OFFLINE_REPLICAS, {"a": [(0, 9.0), (1, 2.0)], "b": [(1, 3.0)], "c": [(1, 0.0)]})
    latest = mx.latest_samples(told, F.lit(T0 + dt.timedelta(hours=1)), "5 hours")
    assert mx.offline_replicas(latest).first()[0] == 5.0
    assert mx.brokers_without_offline(latest).first()[0] == 1


def test_delivery_gaps_cover_all_missing_days(spark):
    days = [("z", "r", d) for d in ("20260101", "20260102", "20260105", "20260105", "20260134", "20260301")] + [("z", None, "20260103"), ("z", "full", "20260110")]
    checked = spark.createDataFrame(days, "zone string, rule string, file_date string")
    gaps = {(r.rule, str(r.gap_start), str(r.gap_end), r.n_days, r.is_open, r.n_delivered) for r in ld.delivery_gaps(checked, F.lit("20260110")).collect()}
    assert gaps == {("r", "2026-01-03", "2026-01-04", 2, False, 3), ("r", "2026-01-06", "2026-01-10", 5, True, 3)}
