"""Lineage tables are joined by shuffles: none that grows with the catalog is collected on the driver."""

import pytest

from tests.fixtures import SHEET_SCHEMA, account_pipeline
from tidemark.operators import lineage as lin
from tidemark.operators import trace as tr
from tidemark.plans.sheets import SheetLineage
from tidemark.sources.sheets import long_sheet_catalog
from tidemark.sources.tables import write_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def checkpointed(spark, monkeypatch):
    """The plans of all tables that are checkpointed during a test."""
    kind, plans = type(spark.range(0)), []
    real = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df, *args: (plans.append(plan(df)), real(df, *args))[1])
    return plans


@pytest.fixture()
def lineage(spark, checkpointed, out_dir):
    # Spark knows the size of written tables only; this one is small enough to be copied.
    rows = write_table(spark.createDataFrame(account_pipeline(), SHEET_SCHEMA), f"{out_dir}/rows")
    return SheetLineage(long_sheet_catalog(rows)[0], shared_edges=False)


def test_edges_copy_no_table(lineage, checkpointed):
    plans = [*checkpointed, plan(lineage.edges)]
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)


def test_upstream_trace_copies_no_table(lineage, checkpointed, out_dir):
    edges = write_table(lineage.edges, f"{out_dir}/edges")
    del checkpointed[:]
    assert tr.upstream_trace(edges).count() > 12
    assert any("SortMergeJoin" in p for p in checkpointed) and not any("Broadcast" in p for p in checkpointed)


def test_mapped_output_columns_copy_no_table(lineage):
    found = tr.mapped_output_columns(tr.upstream_trace(lineage.edges), lineage.datasets())
    assert "SortMergeJoin" in plan(found) and "Broadcast" not in plan(found)
    assert {r.column_name for r in found.collect()} == {"acct_id", "acct_key", "branch", "rate", "opened"}


def test_orphan_staging_columns_copy_no_table(lineage):
    down = tr.downstream_impact(tr.upstream_trace(lineage.edges))
    found = tr.orphan_staging_columns(lineage.lines, down, lineage.datasets())
    assert "SortMergeJoin" in plan(found) and "Broadcast" not in plan(found)
    assert [r.column_name for r in found.collect()] == ["legacy"]


def test_lineage_coverage_copies_no_table(lineage):
    edges = lineage.edges.checkpoint()
    unbacked = lin.unbacked_columns(lineage.routing, lineage.source_edges()).checkpoint()
    found = lin.lineage_coverage(lineage.lines, edges, unbacked, lin.derived_output_columns(lineage.lines))
    assert "SortMergeJoin" in plan(found) and "Broadcast" not in plan(found)
    assert found.first().n_edges == 12
