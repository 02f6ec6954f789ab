"""Hand-worked lineage cases and laws of the lineage operators."""

import json

from pyspark.sql import functions as F

from tests.fixtures import SHEET_SCHEMA, account_pipeline, line
from tidemark.operators import catalog as cat
from tidemark.operators import events as ev
from tidemark.operators import lineage as lin
from tidemark.operators import trace as tr
from tidemark.plans.sheets import SheetLineage, build_run_events
from tidemark.sources.sheets import long_sheet_catalog


def _catalog(spark, rows):
    return long_sheet_catalog(spark.createDataFrame(rows, SHEET_SCHEMA))[0]


def test_account_pipeline_has_twelve_edges(spark):
    lineage = SheetLineage(_catalog(spark, account_pipeline()))
    edges = {(r.out_dataset, r.out_column, r.in_dataset, r.in_column, r.kind) for r in lineage.edges.collect()}
    assert len(edges) == lineage.edges.count() == 12
    assert ("acct.tsp9005", "rate", "acct.stg9005", "rate", "IDENTITY") in edges
    assert ("intermediate-9005-extract", "rate", "acct.tsp9005", "rate", "IDENTITY") in edges
    assert ("intermediate-9005-extract", "opened", "acct.stg9005", "opened", "IDENTITY") in edges
    assert ("acct.out", "acct_key", "intermediate-9000-extract", "acct_id", "COMPOSITE_KEY") in edges
    assert ("acct.out", "acct_key", "intermediate-9000-extract", "branch", "COMPOSITE_KEY") in edges
    # The composite key replaces the identity edge of acct_key, and lands on acct_key only.
    assert not any(e[1] == "acct_key" and e[4] == "IDENTITY" for e in edges if e[0] == "acct.out")
    assert not any(e[1] == "note" and e[4] == "COMPOSITE_KEY" for e in edges)


def test_unbacked_columns_and_types(spark):
    lines = cat.last_line_per_name(_catalog(spark, account_pipeline()))
    routing = lin.intermediate_routing(lines)
    unbacked = lin.unbacked_columns(routing, lin.intermediate_source_edges(lines, routing))
    assert {r.column_name for r in unbacked.filter("not has_source").collect()} == {"acct_key", "note"}
    types = {r.column_name: r.type_label for r in routing.collect()}
    assert types["acct_id"] == "VARCHAR2(20)"
    assert types["note"] == "UNKNOWN (empty field)"
    # Each intermediate column keeps its own type, never another column's.
    assert types["rate"] == "NUMBER(5,2)"


def test_near_misses_name_the_column_that_was_meant(spark):
    ns, out, stg, tsp = "p", "p.out", "p.stg", "p.tsp"
    rows = [
        line("o", ns, out, "output", None, 1, "Rate ", rt=1, mp="Direct Mapping"),
        line("o", ns, out, "output", None, 2, "key", rt=1, mp="Composite", jc="rate, KEY, other"),
        line("o", ns, out, "output", None, 3, "branch", rt=1, mp="Direct Mapping"),
        line("s", ns, stg, "staging", 1, 1, "rate"),
        line("s", ns, stg, "staging", 1, 2, "branch"),
        line("s", ns, stg, "staging", 1, 3, "BRANCH"),
        line("t", ns, tsp, "transposed", 1, 1, "RATE", mp="Direct Mapping"),
        line("x", ns, "p.other", "staging", 2, 1, "Key"),
    ]
    lines = cat.last_line_per_name(_catalog(spark, rows))
    found = lin.lineage_near_misses(lines, lin.intermediate_routing(lines))
    extract = "intermediate-1-extract"
    # "branch" exists as it is spelled, "other" has no similar column, and record type 2 is no source of record type 1.
    assert sorted(map(tuple, found.collect())) == sorted([
        (ns, extract, "Rate ", "Rate ", stg, "rate"),
        (ns, extract, "Rate ", "Rate ", tsp, "RATE"),
        (ns, tsp, "RATE", "RATE", stg, "rate"),
        (ns, out, "key", "rate", extract, "Rate "),
        (ns, out, "key", "KEY", extract, "key"),
    ])


def test_upstream_trace_of_composite_key(spark):
    lineage = SheetLineage(_catalog(spark, account_pipeline()))
    up = tr.upstream_trace(lineage.edges).filter("column_name = 'acct_key'")
    got = {(r.src_dataset, r.src_column, r.depth) for r in up.collect()}
    assert got == {
        ("intermediate-9000-extract", "acct_id", 1),
        ("intermediate-9000-extract", "branch", 1),
        ("acct.stg9000", "acct_id", 2),
        ("acct.stg9000", "branch", 2),
    }


def test_trace_depth_limit_and_downstream_law(spark):
    lineage = SheetLineage(_catalog(spark, account_pipeline()))
    up = tr.upstream_trace(lineage.edges)
    assert up.filter("depth > 1").count() > 0
    assert tr.upstream_trace(lineage.edges, max_depth=1).filter("depth > 1").count() == 0
    down = tr.downstream_impact(up)
    swapped = down.select(
        "namespace",
        F.col("dep_dataset").alias("dataset"),
        F.col("dep_column").alias("column_name"),
        F.col("dataset").alias("src_dataset"),
        F.col("column_name").alias("src_column"),
        "depth",
    )
    assert swapped.exceptAll(up).count() == 0 and up.exceptAll(swapped).count() == 0


def test_trace_on_a_cycle_gives_least_cycle_length(spark):
    edges = spark.createDataFrame(
        [("n", "b", "x", "a", "x", "IDENTITY", None, "t"), ("n", "a", "x", "b", "x", "IDENTITY", None, "t")],
        "namespace string, out_dataset string, out_column string, in_dataset string, in_column string, "
        "kind string, position int, description string",
    )
    got = {(r.dataset, r.src_dataset, r.depth) for r in tr.upstream_trace(edges).collect()}
    assert got == {("b", "a", 1), ("a", "b", 1), ("a", "a", 2), ("b", "b", 2)}


def test_join_condition_fields_keep_order_repeats_and_spacing(spark):
    rows = [
        line("o", "n", "n.out", "output", None, 1, "k", None, 9000, "Composite", " a , ,b,a ", None),
        line("o", "n", "n.out", "output", None, 2, "d", None, 9000, "direct mapping", "x", None),
        line("o", "n", "n.out", "output", None, 3, "e", None, 9000, "Direct Mapping", "x", None),
    ]
    got = cat.join_condition_fields(cat.last_line_per_name(_catalog(spark, rows))).orderBy("column_name", "position").collect()
    assert [(r.column_name, r.position, r.field) for r in got] == [("d", 1, "x"), ("k", 1, "a"), ("k", 2, "b"), ("k", 3, "a")]
    assert got[1].description == "Composite key derived from  a ,  , b, a "


def test_repeated_name_takes_highest_line_and_blank_rec_type_is_unrouted(spark):
    rows = [
        line("o", "n", "n.out", "output", None, 1, "c", "int", 9000, "Direct Mapping", None, "first"),
        line("o", "n", "n.out", "output", None, 2, "c", "date", 9004, "Direct Mapping", None, "second"),
        line("o", "n", "n.out", "output", None, 3, "u", "int", None, "Direct Mapping", None, ""),
        line("o", "n", "n.out", "output", None, 4, "", "int", 9000, "Direct Mapping", None, ""),
    ]
    catalog, quarantine = long_sheet_catalog(spark.createDataFrame(rows + rows[:1], SHEET_SCHEMA))
    assert catalog.count() == 3 and quarantine.count() == 1
    lines = cat.last_line_per_name(catalog)
    routing = lin.intermediate_routing(lines).collect()
    assert [(r.dataset, r.column_name, r.type_label) for r in routing] == [("intermediate-9004-extract", "c", "DATE")]
    desc = {r.column_name: r.description for r in cat.column_descriptions(catalog).collect()}
    assert desc == {"c": "second", "u": "No description available"}
    derived = lin.derived_output_columns(lines).collect()
    assert [(r.column_name, r.rec_type) for r in derived] == [("u", None)]


def test_job_graph_and_events_cover_every_job(spark):
    lineage = SheetLineage(_catalog(spark, account_pipeline()))
    io = lineage.job_io()
    outputs = {r.job_output for r in io.filter("direction = 'output'").collect()}
    assert outputs == {"acct.stg9000", "acct.stg9005", "acct.tsp9005", "intermediate-9000-extract",
                       "intermediate-9005-extract", "acct.out"}
    inputs = {(r.job_output, r.dataset) for r in io.filter("direction = 'input'").collect()}
    assert ("acct.tsp9005", "acct.stg9005") in inputs
    assert ("acct.out", "intermediate-9005-extract") in inputs
    events = build_run_events(lineage, "2026-03-01T00:00:00Z", "run-1", "test-producer")
    rows = {r.job_output: r for r in events.collect()}
    assert set(rows) == outputs
    # seq puts every job after the jobs writing its inputs.
    for out, inp in inputs:
        assert rows[inp].seq < rows[out].seq
    payload = json.loads(rows["acct.out"].payload)
    assert payload["eventType"] == "COMPLETE" and payload["eventTime"] == "2026-03-01T00:00:00.000000Z"
    assert [d["name"] for d in payload["inputs"]] == ["intermediate-9000-extract", "intermediate-9005-extract"]
    lineage_fields = payload["outputs"][0]["facets"]["columnLineage"]["fields"]
    assert lineage_fields["acct_key"]["transformationType"] == "COMPOSITE_KEY"
    assert [f["field"] for f in lineage_fields["acct_key"]["inputFields"]] == ["acct_id", "branch"]
    source = json.loads(rows["acct.stg9000"].payload)
    assert source["inputs"] == [] and source["outputs"][0]["facets"]["columnLineage"]["fields"] == {}
    again = {r.job_output: r.payload for r in build_run_events(lineage, "2026-03-01T00:00:00Z", "run-1", "test-producer").collect()}
    assert again == {k: v.payload for k, v in rows.items()}


def test_payload_lineage_parses_back_to_edges(spark, data_root):
    from tidemark.plans import sheets

    path = f"{data_root}/sf0.001"
    lineage = SheetLineage(sheets._catalog(spark, path))
    events = build_run_events(lineage, "2026-03-01T00:00:00Z", "k", "p")
    from_payload = set()
    for r in events.collect():
        for out in json.loads(r.payload)["outputs"]:
            for col, facet in out["facets"].get("columnLineage", {}).get("fields", {}).items():
                for f in facet["inputFields"]:
                    from_payload.add((out["name"], col, f.get("name"), f["field"]))
    edges = {(r.out_dataset, r.out_column, r.in_dataset, r.in_column) for r in lineage.edges.collect()}
    assert from_payload == edges


def test_event_archive_holds_every_payload(spark, data_root):
    from tidemark.plans import sheets

    lineage = SheetLineage(sheets._catalog(spark, f"{data_root}/sf0.001"))
    events = build_run_events(lineage, "2026-03-01T00:00:00Z", "k", "p")
    archive = {r.namespace: r for r in ev.event_archive(events).collect()}
    per_ns = {}
    for r in events.collect():
        per_ns.setdefault(r.namespace, {})[r.job] = json.loads(r.payload)
    assert set(archive) == set(per_ns)
    for ns, doc in archive.items():
        assert doc.n_events == len(per_ns[ns])
        assert json.loads(doc.document) == per_ns[ns]


def test_bucketed_position_equals_row_number(spark):
    from pyspark.sql import Window

    from tidemark.operators.sizing import bucketed_position

    df = spark.range(0, 5000).select(
        (F.col("id") % 3).alias("k"), (F.col("id") * 7 + 1).alias("o")
    )
    got = bucketed_position(df, ["k"], "o", bucket_width=50)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("k").orderBy("o")).cast("int"))
    assert got.exceptAll(want.select(*got.columns)).count() == 0 and got.count() == 5000
