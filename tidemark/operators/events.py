"""Lineage run events: schema and column-lineage facets, event payloads, archives.

Events follow the OpenLineage run-event layout: eventType, eventTime,
producer, id, job{namespace, name}, run{runId}, inputs and outputs, where each
dataset carries a schema facet and outputs also a columnLineage facet. All
payloads are built with ``to_json`` from structs; every collected list is
bounded by one dataset's columns or one pipeline's jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import json_string, type_label, uuid_from
from tidemark.operators.catalog import column_descriptions

SCHEMA_URL_PREFIX = "http://example.com/schema_"
SCHEMA_FACET_URL = "https://openlineage.io/spec/facets/1-1-1/SchemaDatasetFacet.json"
LINEAGE_FACET_URL = "https://openlineage.io/spec/facets/1-0-2/ColumnLineageDatasetFacet.json"
EVENT_TIME_FORMAT = "%Y-%m-%dT%H:%M:%S.%fZ"

FIELD_TYPE = "array<struct<name:string,type:string,description:string>>"


def schema_facets(catalog: DataFrame, routing: DataFrame, producer: str, lines: DataFrame | None = None) -> DataFrame:
    """One schema record per dataset: fields in sheet order (intermediates in position order).

    ``lines`` (one row per name), when given, saves recomputing the descriptions' deduplication.
    """
    desc = column_descriptions(catalog) if lines is None else column_descriptions(lines)
    lines = catalog.join(desc.withColumnRenamed("description", "_desc"), ["namespace", "dataset", "column_name"], "left")
    sheet_fields = lines.select(
        "namespace",
        "dataset",
        F.col("ordinal").alias("_order"),
        F.struct(
            F.col("column_name").alias("name"),
            type_label(F.col("data_type")).alias("type"),
            F.col("_desc").alias("description"),
        ).alias("field"),
    )
    inter_fields = routing.select(
        "namespace",
        "dataset",
        F.col("position").alias("_order"),
        F.struct(
            F.col("column_name").alias("name"),
            F.col("type_label").alias("type"),
            F.lit(None).cast("string").alias("description"),
        ).alias("field"),
    )
    grouped = (
        sheet_fields.unionByName(inter_fields)
        .groupBy("namespace", "dataset")
        .agg(F.array_sort(F.collect_list(F.struct("_order", "field"))).alias("_f"))
    )
    return grouped.select(
        "namespace",
        "dataset",
        F.lit(producer).alias("producer"),
        F.concat(F.lit(SCHEMA_URL_PREFIX), F.col("dataset")).alias("schema_url"),
        F.transform("_f", lambda x: x["field"]).alias("fields"),
    )


def column_lineage_facets(edges: DataFrame) -> DataFrame:
    """Per output column: its input fields (by position, then dataset), description and kind."""
    entry = F.struct(
        F.col("position"),
        F.col("in_dataset"),
        F.col("in_column"),
        F.struct(F.col("namespace"), F.col("in_dataset").alias("name"), F.col("in_column").alias("field")).alias("f"),
    )
    grouped = edges.groupBy("namespace", F.col("out_dataset").alias("dataset"), F.col("out_column").alias("column_name")).agg(
        F.array_sort(F.collect_list(entry)).alias("_e"),
        F.min("description").alias("transformation_description"),
        F.min("kind").alias("transformation_type"),
    )
    return grouped.select(
        "namespace",
        "dataset",
        "column_name",
        F.transform("_e", lambda x: x["f"]).alias("input_fields"),
        "transformation_description",
        "transformation_type",
    )


def _dataset_json_structs(schemas: DataFrame, lineage: DataFrame, producer: str) -> DataFrame:
    """Per dataset, its event struct (schema facet, and the column-lineage facet if it has one)."""
    per_dataset = lineage.groupBy("namespace", "dataset").agg(
        F.map_from_entries(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        F.col("column_name"),
                        F.struct(
                            F.col("input_fields").alias("inputFields"),
                            F.col("transformation_description").alias("transformationDescription"),
                            F.col("transformation_type").alias("transformationType"),
                        ),
                    )
                )
            )
        ).alias("_fields")
    )
    joined = schemas.join(per_dataset, ["namespace", "dataset"], "left")
    schema_facet = F.struct(
        F.lit(producer).alias("_producer"),
        F.col("schema_url").alias("_schemaURL"),
        F.col("fields"),
    )
    # Every output carries a column-lineage facet; a dataset without lineage (a source) has no fields in it.
    no_fields = F.create_map().cast(joined.schema["_fields"].dataType)
    lineage_facet = F.struct(
        F.lit(producer).alias("_producer"),
        F.lit(LINEAGE_FACET_URL).alias("_schemaURL"),
        F.coalesce(F.col("_fields"), no_fields).alias("fields"),
    )
    return joined.select(
        "namespace",
        "dataset",
        F.struct(F.col("namespace"), F.col("dataset").alias("name"), F.struct(schema_facet.alias("schema")).alias("facets")).alias(
            "as_input"
        ),
        F.struct(
            F.col("namespace"),
            F.col("dataset").alias("name"),
            F.struct(schema_facet.alias("schema"), lineage_facet.alias("columnLineage")).alias("facets"),
        ).alias("as_output"),
    )


def _by_dataset(left, right):
    """Comparator ordering dataset structs by name (the structs hold maps, which do not sort)."""
    a, b = left["dataset"], right["dataset"]
    return F.when(a < b, -1).when(a > b, 1).otherwise(0)


def run_events(
    job_io: DataFrame,
    sequence: DataFrame,
    schemas: DataFrame,
    lineage: DataFrame,
    event_time: str,
    run_key: str,
    producer: str,
) -> DataFrame:
    """One COMPLETE event per job, with its inputs and outputs and their facets, as JSON.

    ``event_time`` is the formatted UTC time; ids are UUID-shaped hashes of
    run_key, namespace and job, so a rerun with the same key gives the same
    payloads.
    """
    ds = _dataset_json_structs(schemas, lineage, producer)
    rows = job_io.join(ds, ["namespace", "dataset"], "left")
    per_job = rows.groupBy("namespace", "job_output", "job").agg(
        F.array_sort(
            F.collect_list(F.when(F.col("direction") == "input", F.struct("dataset", "as_input"))), _by_dataset
        ).alias("_in"),
        F.array_sort(
            F.collect_list(F.when(F.col("direction") == "output", F.struct("dataset", "as_output"))), _by_dataset
        ).alias("_out"),
    )
    per_job = per_job.join(sequence.select("namespace", "job_output", "seq"), ["namespace", "job_output"])
    event = F.struct(
        F.lit("COMPLETE").alias("eventType"),
        F.lit(event_time).alias("eventTime"),
        F.lit(producer).alias("producer"),
        uuid_from(F.lit(run_key), F.col("namespace"), F.col("job_output"), F.lit("event")).alias("id"),
        F.struct(F.col("namespace"), F.col("job").alias("name")).alias("job"),
        F.struct(uuid_from(F.lit(run_key), F.col("namespace"), F.col("job_output"), F.lit("run")).alias("runId")).alias("run"),
        F.transform("_in", lambda x: x["as_input"]).alias("inputs"),
        F.transform("_out", lambda x: x["as_output"]).alias("outputs"),
    )
    return per_job.select(
        "namespace",
        "job_output",
        "seq",
        F.lit("COMPLETE").alias("event_type"),
        F.lit(event_time).alias("event_time"),
        F.transform("_in", lambda x: x["dataset"]).alias("inputs"),
        F.transform("_out", lambda x: x["dataset"]).alias("outputs"),
        F.to_json(event, {"ignoreNullFields": "false"}).alias("payload"),
        "job",
    )


def event_archive(events: DataFrame) -> DataFrame:
    """One JSON document per pipeline, keyed by job name, whose values are the event payloads."""
    grouped = events.groupBy("namespace").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.array_sort(F.collect_list(F.struct("seq", "job", "payload"))).alias("_e"),
    )
    entries = F.transform("_e", lambda x: F.concat(json_string(x["job"]), F.lit(":"), x["payload"]))
    return grouped.select(
        "namespace",
        F.col("n_events").cast("long"),
        F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}")).alias("document"),
    )
