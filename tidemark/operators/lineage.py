"""Column- and dataset-level lineage of sheet pipelines.

A pipeline (namespace) has staging sheets S_r and optional transposed sheets
T_r per record type r, and one output sheet O whose lines name the record
type that supplies them. Output columns are routed to one intermediate
dataset I_r per record type. All joins are equi-joins keyed by namespace (and
record type or column name), so every pipeline is handled in one job.

Most operators take ``lines``: the catalog with one row per (namespace,
dataset, column_name), the highest-ordinal line of a repeated name
(``last_line_per_name``). Jobs compute it once and share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import has_field_text, strip_space, type_label
from tidemark.operators.catalog import join_condition_fields
from tidemark.operators.sizing import bucketed_position, large

IDENTITY = "IDENTITY"
COMPOSITE_KEY = "COMPOSITE_KEY"
TRANSFERRED = "Transferred without modification"
DEFAULT_REC_TYPES = (9000, 9004, 9005, 9019)

EDGE_COLUMNS = ["namespace", "out_dataset", "out_column", "in_dataset", "in_column", "kind", "position", "description"]


def intermediate_name(rec_type) -> F.Column:
    return F.concat(F.lit("intermediate-"), rec_type.cast("string"), F.lit("-extract"))


def _tier(lines: DataFrame, tier: str, prefix: str) -> DataFrame:
    """Columns of one tier keyed by (namespace, rec_type, column_name)."""
    return lines.filter(F.col("tier") == tier).select(
        "namespace", "rec_type", "column_name", F.col("dataset").alias(f"{prefix}_dataset")
    )


def sheet_datasets(catalog: DataFrame) -> DataFrame:
    """One row per sheet dataset: namespace, dataset, tier and (non-output) record type."""
    return catalog.select(
        "namespace",
        "dataset",
        "tier",
        F.when(F.col("tier") != "output", F.col("rec_type")).alias("rec_type"),
    ).distinct()


def intermediate_routing(lines: DataFrame) -> DataFrame:
    """One intermediate column per routed output column, in output order, with its own type.

    Positions are ranks of the line number within (namespace, record type),
    computed bucket by bucket so a very wide output sheet is not ranked in one task.

    Returns namespace, dataset, position, column_name, type_label and, for the
    lineage builder, rec_type, ordinal and the output dataset it feeds.
    """
    out = lines.filter((F.col("tier") == "output") & F.col("rec_type").isNotNull())
    ranked = bucketed_position(out, ["namespace", "rec_type"], "ordinal")
    return ranked.select(
        "namespace",
        intermediate_name(F.col("rec_type")).alias("dataset"),
        "position",
        "column_name",
        type_label(F.col("data_type")).alias("type_label"),
        "rec_type",
        "ordinal",
        F.col("dataset").alias("output_dataset"),
    )


def _identity(df: DataFrame, out_ds: str, in_ds: str) -> DataFrame:
    return df.select(
        "namespace",
        F.col(out_ds).alias("out_dataset"),
        F.col("column_name").alias("out_column"),
        F.col(in_ds).alias("in_dataset"),
        F.col("column_name").alias("in_column"),
        F.lit(IDENTITY).alias("kind"),
        F.lit(None).cast("int").alias("position"),
        F.lit(TRANSFERRED).alias("description"),
    )


def staging_transposed_edges(lines: DataFrame) -> DataFrame:
    """IDENTITY edges between same-named columns of S_r and T_r."""
    t = _tier(lines, "transposed", "t")
    s = _tier(lines, "staging", "s")
    return _identity(t.join(large(s), ["namespace", "rec_type", "column_name"]), "t_dataset", "s_dataset")


def intermediate_source_edges(lines: DataFrame, routing: DataFrame | None = None) -> DataFrame:
    """IDENTITY edges into I_r: from T_r when it has the column, otherwise from S_r."""
    routing = routing if routing is not None else intermediate_routing(lines)
    t = _tier(lines, "transposed", "t")
    s = _tier(lines, "staging", "s")
    joined = (
        routing.select("namespace", "rec_type", "column_name", F.col("dataset").alias("i_dataset"))
        .join(large(t), ["namespace", "rec_type", "column_name"], "left")
        .join(large(s), ["namespace", "rec_type", "column_name"], "left")
        .withColumn("src_dataset", F.coalesce("t_dataset", "s_dataset"))
        .filter(F.col("src_dataset").isNotNull())
    )
    return _identity(joined, "i_dataset", "src_dataset")


def output_fan_in_edges(routing: DataFrame) -> DataFrame:
    """IDENTITY edges from I_r to the output column routed to it."""
    return _identity(routing, "output_dataset", "dataset")


def output_fan_out_edges(lines: DataFrame, routing: DataFrame | None = None) -> DataFrame:
    """The legacy unresolved fan-in: every output column from every intermediate of its namespace."""
    routing = routing if routing is not None else intermediate_routing(lines)
    outputs = lines.filter(F.col("tier") == "output").select(
        "namespace", F.col("dataset").alias("o_dataset"), "column_name"
    )
    intermediates = routing.select("namespace", F.col("dataset").alias("i_dataset")).distinct()
    return _identity(outputs.join(large(intermediates), "namespace"), "o_dataset", "i_dataset")


def composite_key_edges(lines: DataFrame, fields: DataFrame | None = None) -> DataFrame:
    """COMPOSITE_KEY edges of transposed columns, one per field, from S_r of the same record type."""
    fields = fields if fields is not None else join_condition_fields(lines)
    staging = (
        sheet_datasets(lines).filter(F.col("tier") == "staging").select("namespace", "rec_type", F.col("dataset").alias("s_dataset"))
    )
    t = fields.filter(F.col("tier") == "transposed").join(large(staging), ["namespace", "rec_type"], "left")
    return t.select(
        "namespace",
        F.col("dataset").alias("out_dataset"),
        F.col("column_name").alias("out_column"),
        F.col("s_dataset").alias("in_dataset"),
        F.col("field").alias("in_column"),
        F.lit(COMPOSITE_KEY).alias("kind"),
        "position",
        "description",
    )


def composite_key_edges_multi(lines: DataFrame, routing: DataFrame | None = None, fields: DataFrame | None = None) -> DataFrame:
    """COMPOSITE_KEY edges of output columns, resolved against every intermediate of the pipeline.

    One edge per field and per intermediate holding a column of that name, or
    one edge with a null source dataset when none holds it.
    """
    routing = routing if routing is not None else intermediate_routing(lines)
    fields = fields if fields is not None else join_condition_fields(lines)
    holders = routing.select("namespace", F.col("dataset").alias("i_dataset"), F.col("column_name").alias("field"))
    o = fields.filter(F.col("tier") == "output").join(large(holders), ["namespace", "field"], "left")
    return o.select(
        "namespace",
        F.col("dataset").alias("out_dataset"),
        F.col("column_name").alias("out_column"),
        F.col("i_dataset").alias("in_dataset"),
        F.col("field").alias("in_column"),
        F.lit(COMPOSITE_KEY).alias("kind"),
        "position",
        "description",
    )


def override_edges(identity: DataFrame, composite: DataFrame) -> DataFrame:
    """Composite lineage replaces every other edge of its column, or is added when there was none."""
    keys = composite.select("namespace", "out_dataset", "out_column").distinct()
    kept = identity.join(large(keys), ["namespace", "out_dataset", "out_column"], "left_anti")
    return kept.select(*EDGE_COLUMNS).unionByName(composite.select(*EDGE_COLUMNS))


def sheet_column_lineage(lines: DataFrame, routing: DataFrame | None = None, fields: DataFrame | None = None) -> DataFrame:
    """All column lineage edges of every pipeline, composite keys overriding identity edges."""
    routing = routing if routing is not None else intermediate_routing(lines)
    fields = fields if fields is not None else join_condition_fields(lines)
    identity = (
        staging_transposed_edges(lines)
        .unionByName(intermediate_source_edges(lines, routing))
        .unionByName(output_fan_in_edges(routing))
    )
    composite = composite_key_edges(lines, fields).unionByName(composite_key_edges_multi(lines, routing, fields))
    return override_edges(identity, composite)


def unbacked_columns(routing: DataFrame, source_edges: DataFrame) -> DataFrame:
    """Each intermediate column flagged with whether it has an upstream source."""
    sourced = source_edges.select(
        "namespace", F.col("out_dataset").alias("dataset"), F.col("out_column").alias("column_name"), F.lit(True).alias("_src")
    ).distinct()
    return routing.select("namespace", "dataset", "column_name").join(
        large(sourced), ["namespace", "dataset", "column_name"], "left"
    ).select("namespace", "dataset", "column_name", F.coalesce("_src", F.lit(False)).alias("has_source"))


def lineage_near_misses(lines: DataFrame, routing: DataFrame, fields: DataFrame | None = None) -> DataFrame:
    """Source names that no upstream dataset has, with the upstream columns that differ only in case or outer white space.

    An intermediate column is looked up by its own name in the staging and
    transposed datasets of its record type, a transposed column by its
    condition's fields (or its own name) in the staging dataset, and an output
    column by its fields in all intermediates. Names without any such column
    give no row.
    """
    fields = fields if fields is not None else join_condition_fields(lines)
    # Where a name is looked up: the record type's sheets of one or two tiers, or (record type -1) all intermediates.
    every = F.lit(-1).alias("rec_type")
    looked_up = ["namespace", "dataset", "column_name", "missing_name"]
    by_field = lambda tier: fields.filter(F.col("tier") == tier)
    own_name = lines.filter(F.col("tier") == "transposed").join(large(by_field("transposed")), ["namespace", "dataset", "column_name"], "left_anti")
    wanted = (
        routing.select("namespace", "dataset", "column_name", F.col("column_name").alias("missing_name"), F.lit("sheets").alias("place"), "rec_type")
        .unionByName(by_field("transposed").select("namespace", "dataset", "column_name", F.col("field").alias("missing_name"), F.lit("staging").alias("place"), "rec_type"))
        .unionByName(own_name.select("namespace", "dataset", "column_name", F.col("column_name").alias("missing_name"), F.lit("staging").alias("place"), "rec_type"))
        .unionByName(by_field("output").select("namespace", "dataset", "column_name", F.col("field").alias("missing_name"), F.lit("intermediate").alias("place"), every))
    )
    places = F.when(F.col("tier") == "staging", F.array(F.lit("sheets"), F.lit("staging"))).otherwise(F.array(F.lit("sheets")))
    found = ["namespace", F.col("dataset").alias("found_dataset"), F.col("column_name").alias("found_column")]
    held = (
        lines.filter(F.col("tier").isin("staging", "transposed")).select(*found, F.explode(places).alias("place"), "rec_type")
        .unionByName(routing.select(*found, F.lit("intermediate").alias("place"), every))
    )
    where = ["namespace", "place", "rec_type"]
    missing = wanted.join(large(held.withColumnRenamed("found_column", "missing_name")), [*where, "missing_name"], "left_anti")
    folded = lambda name: F.lower(strip_space(F.col(name))).alias("_folded")
    near = missing.select("*", folded("missing_name")).join(large(held.select("*", folded("found_column"))), [*where, "_folded"])
    return near.select(*looked_up, "found_dataset", "found_column").distinct()


def derived_output_columns(lines: DataFrame, rec_types=DEFAULT_REC_TYPES) -> DataFrame:
    """Output columns whose record type is null or not among the chosen intermediates."""
    out = lines.filter(F.col("tier") == "output")
    chosen = F.col("rec_type").isin(*[int(r) for r in rec_types])
    return out.filter(F.col("rec_type").isNull() | ~chosen).select(
        "namespace", "dataset", "column_name", "rec_type", "ordinal"
    )


def column_diff(lines: DataFrame, routing: DataFrame) -> DataFrame:
    """Columns of S_r and I_r labelled common, input_only or output_only (one full outer join)."""
    staging = lines.filter(F.col("tier") == "staging").select("namespace", "rec_type", "column_name").distinct()
    inter = routing.select("namespace", "rec_type", "column_name").distinct()
    joined = staging.withColumn("_in", F.lit(True)).join(
        large(inter.withColumn("_out", F.lit(True))), ["namespace", "rec_type", "column_name"], "full_outer"
    )
    side = (
        F.when(F.col("_in") & F.col("_out"), "common").when(F.col("_in"), "input_only").otherwise("output_only")
    )
    return joined.select("namespace", F.col("rec_type").cast("int"), "column_name", side.alias("side"))


TIER_RANK = {"staging": 1, "transposed": 2, "intermediate": 3, "output": 4}
JOB_PREFIX = {"staging": "load-", "transposed": "transpose-", "intermediate": "extract-", "output": "publish-"}


def _tier_rank(tier) -> F.Column:
    expr = None
    for name, rank in TIER_RANK.items():
        expr = F.when(tier == name, F.lit(rank)) if expr is None else expr.when(tier == name, F.lit(rank))
    return expr


def _job_name(tier, dataset) -> F.Column:
    expr = None
    for name, prefix in JOB_PREFIX.items():
        cond = tier == name
        expr = F.when(cond, F.lit(prefix)) if expr is None else expr.when(cond, F.lit(prefix))
    return F.concat(expr, dataset)


def pipeline_datasets(lines: DataFrame, routing: DataFrame) -> DataFrame:
    """Every dataset of every pipeline: the sheets and the intermediates."""
    inter = routing.select("namespace", "dataset", F.lit("intermediate").alias("tier"), "rec_type").distinct()
    return sheet_datasets(lines).unionByName(inter)


def dataset_job_graph(lines: DataFrame, routing: DataFrame, edges: DataFrame, datasets: DataFrame | None = None) -> DataFrame:
    """Which job reads and writes which dataset, for every sheet pipeline.

    Jobs: a source job per staging dataset, one per transposed dataset, one per
    intermediate and one fan-in job per output dataset. A job reads the source
    datasets of the edges into its output; without any, it reads the nearest
    upstream dataset of its record type (all intermediates for the fan-in).
    Returns namespace, job, job_output, direction, dataset plus the job's tier.
    """
    datasets = datasets if datasets is not None else pipeline_datasets(lines, routing)
    jobs = datasets.select(
        "namespace", F.col("dataset").alias("job_output"), "tier", "rec_type", _job_name(F.col("tier"), F.col("dataset")).alias("job")
    )
    from_edges = (
        edges.filter(F.col("in_dataset").isNotNull())
        .select("namespace", F.col("out_dataset").alias("job_output"), F.col("in_dataset").alias("dataset"))
        .distinct()
    )
    upstream = datasets.select(
        "namespace", "rec_type", F.col("dataset").alias("up_dataset"), F.col("tier").alias("up_tier")
    )
    candidates = (
        jobs.filter(F.col("tier").isin("transposed", "intermediate"))
        .join(large(upstream.filter(F.col("up_tier").isin("staging", "transposed"))), ["namespace", "rec_type"])
        .filter(
            ((F.col("tier") == "transposed") & (F.col("up_tier") == "staging"))
            | (F.col("tier") == "intermediate")
        )
    )
    nearest_rank = F.max(F.when(F.col("up_tier") == "transposed", 2).otherwise(1)).over(
        Window.partitionBy("namespace", "job_output")
    )
    nearest = (
        candidates.withColumn("_rank", F.when(F.col("up_tier") == "transposed", 2).otherwise(1))
        .withColumn("_best", nearest_rank)
        .filter(F.col("_rank") == F.col("_best"))
        .select("namespace", "job_output", F.col("up_dataset").alias("dataset"))
    )
    fan_in = (
        jobs.filter(F.col("tier") == "output")
        .join(large(datasets.filter(F.col("tier") == "intermediate").select("namespace", F.col("dataset"))), "namespace")
        .select("namespace", "job_output", "dataset")
    )
    fallback = nearest.unionByName(fan_in).join(large(from_edges.select("namespace", "job_output").distinct()), ["namespace", "job_output"], "left_anti")
    inputs = from_edges.unionByName(fallback).join(
        large(jobs.filter(F.col("tier") != "staging").select("namespace", "job_output", "job", "tier")), ["namespace", "job_output"]
    )
    io = inputs.select("namespace", "job", "job_output", "tier", F.lit("input").alias("direction"), "dataset").unionByName(
        jobs.select("namespace", "job", "job_output", "tier", F.lit("output").alias("direction"), F.col("job_output").alias("dataset"))
    )
    return io


def job_sequence(job_io: DataFrame) -> DataFrame:
    """Order a pipeline's jobs so that each comes after the jobs writing its inputs (tier order)."""
    jobs = job_io.select("namespace", "job", "job_output", "tier").distinct()
    w = Window.partitionBy("namespace").orderBy(_tier_rank(F.col("tier")), "job_output")
    return jobs.withColumn("seq", F.row_number().over(w).cast("int"))


def sheet_sanity_warnings(catalog: DataFrame, routing: DataFrame) -> DataFrame:
    """Warnings per pipeline: no transposed dataset, no intermediate, no join condition at all."""
    per_ns = catalog.groupBy("namespace").agg(
        F.count_if(F.col("tier") == "transposed").alias("n_t"),
        F.count_if(has_field_text(F.col("join_condition"))).alias("n_jc"),
    )
    inter = routing.groupBy("namespace").agg(F.count(F.lit(1)).alias("n_i"))
    joined = per_ns.join(large(inter), "namespace", "left")
    warnings = F.filter(
        F.array(
            F.when(F.col("n_t") == 0, F.lit("no_transposed")),
            F.when(F.coalesce("n_i", F.lit(0)) == 0, F.lit("no_intermediate")),
            F.when(F.col("n_jc") == 0, F.lit("no_join_condition")),
        ),
        lambda w: w.isNotNull(),
    )
    return joined.select("namespace", F.explode(warnings).alias("warning"))


def lineage_coverage(lines: DataFrame, edges: DataFrame, unbacked: DataFrame, derived: DataFrame) -> DataFrame:
    """Lineage health per pipeline; every count is zero rather than null."""
    outputs = lines.filter(F.col("tier") == "output")
    out_counts = outputs.groupBy("namespace").agg(
        F.count(F.lit(1)).alias("n_output"),
        F.count_if(F.col("rec_type").isNotNull()).alias("n_routed"),
    )
    namespaces = lines.select("namespace").distinct()
    composite = (
        edges.filter(F.col("kind") == COMPOSITE_KEY)
        .join(large(outputs.select("namespace", F.col("dataset").alias("out_dataset")).distinct()), ["namespace", "out_dataset"])
        .groupBy("namespace")
        .agg(F.count_distinct("out_dataset", "out_column").alias("n_composite"))
    )
    edge_counts = edges.groupBy("namespace").agg(
        F.count(F.lit(1)).alias("n_edges"), F.count_if(F.col("in_dataset").isNull()).alias("n_unresolved")
    )
    unrouted = derived.filter(F.col("rec_type").isNull()).groupBy("namespace").agg(F.count(F.lit(1)).alias("n_unrouted"))
    unb = unbacked.filter(~F.col("has_source")).groupBy("namespace").agg(F.count(F.lit(1)).alias("n_unbacked"))
    joined = namespaces
    for part in (out_counts, composite, unrouted, unb, edge_counts):
        joined = joined.join(large(part), "namespace", "left")
    cols = ["n_output", "n_routed", "n_composite", "n_unrouted", "n_unbacked", "n_edges", "n_unresolved"]
    return joined.select("namespace", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def type_drift(lines: DataFrame, routing: DataFrame, edges: DataFrame) -> DataFrame:
    """IDENTITY edges whose two ends carry different type labels."""
    sheet_types = lines.select(
        "namespace", "dataset", "column_name", type_label(F.col("data_type")).alias("type_label")
    )
    types = sheet_types.unionByName(routing.select("namespace", "dataset", "column_name", "type_label"))
    src = types.select(
        "namespace", F.col("dataset").alias("in_dataset"), F.col("column_name").alias("in_column"), F.col("type_label").alias("in_type")
    )
    dst = types.select(
        "namespace", F.col("dataset").alias("out_dataset"), F.col("column_name").alias("out_column"), F.col("type_label").alias("out_type")
    )
    ident = edges.filter(F.col("kind") == IDENTITY)
    joined = ident.join(large(src), ["namespace", "in_dataset", "in_column"]).join(large(dst), ["namespace", "out_dataset", "out_column"])
    return joined.filter(F.col("in_type") != F.col("out_type")).select(
        "namespace", "in_dataset", "in_column", "out_dataset", "out_column", "in_type", "out_type"
    )
