"""Tracing column lineage: upstream sources, downstream dependants and orphans.

The closure is computed breadth-first with self-joins: each round joins the
newest pairs to the arcs, keeps the pairs not seen before, and checkpoints
them to the shared checkpoint folder so the plan stays short. The number of
rounds is the length of the longest shortest path (three for sheet
pipelines), and each round is a distributed equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sizing import large
from tidemark.session import shared_root

TRACE_COLUMNS = ["namespace", "dataset", "column_name", "src_dataset", "src_column", "depth"]


def lineage_arcs(edges: DataFrame) -> DataFrame:
    """Distinct arcs (namespace, source column) -> (namespace, target column) of resolved edges."""
    return (
        edges.filter(F.col("in_dataset").isNotNull())
        .select(
            "namespace",
            F.col("out_dataset").alias("dataset"),
            F.col("out_column").alias("column_name"),
            F.col("in_dataset").alias("src_dataset"),
            F.col("in_column").alias("src_column"),
        )
        .distinct()
    )


def upstream_trace(edges: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Every column ending an arc with each column it can be reached from, at the least depth."""
    spark = edges.sparkSession
    shared_root(spark)
    arcs = lineage_arcs(edges).checkpoint()
    step = arcs.select(
        "namespace",
        F.col("dataset").alias("mid_dataset"),
        F.col("column_name").alias("mid_column"),
        F.col("src_dataset").alias("next_dataset"),
        F.col("src_column").alias("next_column"),
    )
    reached = arcs.withColumn("depth", F.lit(1))
    frontier = reached
    depth = 1
    while max_depth is None or depth < max_depth:
        nxt = (
            frontier.select(
                "namespace",
                "dataset",
                "column_name",
                F.col("src_dataset").alias("mid_dataset"),
                F.col("src_column").alias("mid_column"),
            )
            .join(large(step), ["namespace", "mid_dataset", "mid_column"])
            .select(
                "namespace",
                "dataset",
                "column_name",
                F.col("next_dataset").alias("src_dataset"),
                F.col("next_column").alias("src_column"),
            )
            .distinct()
            .join(large(reached), ["namespace", "dataset", "column_name", "src_dataset", "src_column"], "left_anti")
            .withColumn("depth", F.lit(depth + 1))
            .checkpoint()
        )
        if nxt.isEmpty():
            break
        # Every part is checkpointed, so the union stays a shallow plan without its own checkpoint.
        reached = reached.unionByName(nxt)
        frontier = nxt
        depth += 1
    return reached.select(*TRACE_COLUMNS)


def downstream_impact(upstream: DataFrame) -> DataFrame:
    """Every column starting an arc with each column reachable from it: the upstream pairs swapped."""
    return upstream.select(
        "namespace",
        F.col("src_dataset").alias("dataset"),
        F.col("src_column").alias("column_name"),
        F.col("dataset").alias("dep_dataset"),
        F.col("column_name").alias("dep_column"),
        "depth",
    )


def mapped_output_columns(upstream: DataFrame, datasets: DataFrame) -> DataFrame:
    """Output columns reached from a staging or transposed column through any record type."""
    tiers = datasets.select("namespace", "dataset", "tier")
    outs = tiers.filter(F.col("tier") == "output").select("namespace", "dataset")
    srcs = tiers.filter(F.col("tier").isin("staging", "transposed")).select(
        "namespace", F.col("dataset").alias("src_dataset")
    )
    return (
        upstream.join(large(outs), ["namespace", "dataset"], "left_semi")
        .join(large(srcs), ["namespace", "src_dataset"], "left_semi")
        .select("namespace", "column_name")
        .distinct()
    )


def orphan_staging_columns(catalog: DataFrame, downstream: DataFrame, datasets: DataFrame) -> DataFrame:
    """Staging columns with no downstream path into an output dataset."""
    outs = datasets.filter(F.col("tier") == "output").select("namespace", F.col("dataset").alias("dep_dataset"))
    feeding = downstream.join(large(outs), ["namespace", "dep_dataset"], "left_semi").select("namespace", "dataset", "column_name")
    staging = catalog.filter(F.col("tier") == "staging").select("namespace", "dataset", "column_name").distinct()
    return staging.join(large(feeding), ["namespace", "dataset", "column_name"], "left_anti")
