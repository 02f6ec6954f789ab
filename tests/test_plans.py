"""Physical plans keep the shapes the jobs rely on at scale."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import metrics as mx
from tidemark.plans import landing, metrics, sheets


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.01"


def test_landing_match_uses_equi_joins_only(spark, data, capsys):
    plan = _plan(landing.file_rule_match(spark, data), capsys)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan


def test_latest_samples_filters_reach_the_scan(spark, data, capsys):
    samples = metrics.samples_table(spark, data)
    at = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    plan = _plan(mx.latest_samples(samples, F.lit(at), "5 minutes", [mx.COUNT]), capsys)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "ts" in pushed[0] and "metric" in pushed[0]
    assert "ReadSchema: struct<ts:timestamp,metric:string,job:string,cluster:string,instance:string,topic:string,name:string,value:double>" in plan


def test_range_panel_needs_no_window(spark, data, capsys):
    plan = _plan(metrics.dashboard_range(spark, data), capsys)
    assert "Window" not in plan


def test_cardinality_uses_sketches(spark, data, capsys):
    plan = _plan(metrics.series_cardinality_estimate(spark, data), capsys)
    assert "hll_sketch_agg" in plan and "Union" not in plan and "Join" not in plan


def test_lineage_edges_have_no_cross_join(spark, data, capsys):
    edges = sheets.SheetLineage(sheets._catalog(spark, data), materialize=False).edges
    plan = _plan(edges, capsys)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Join" in plan
