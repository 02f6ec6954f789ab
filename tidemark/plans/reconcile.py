"""Load jobs over the raw account extract: project to a target, filter, write CSV, infer types."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import strip_space
from tidemark.operators import extracts, joinable
from tidemark.operators import reconcile as rc
from tidemark.session import run_folder
from tidemark.sinks.csv_files import NULL_MARKER, csv_sink, read_csv_text, read_csv_typed
from tidemark.sources.tables import read_table, write_table


# The record type that each column of the account extract belongs to.
COLUMN_TYPES = {
    "record_id": 9000, "acct_id": 9000, "branch": 9000, "currency": 9000, "status": 9000,
    "value": 9004, "opened": 9005, "rate": 9005, "note": 9019,
}


# Tables whose columns are compared to find what they can be joined by.
JOINED_TABLES = ("customer", "supplier", "part", "nation", "region", "orders", "lineitem", "account_records")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_records")


def common_columns(spark: SparkSession, data_dir: str, target_columns=rc.DEFAULT_TARGET_COLUMNS) -> DataFrame:
    return rc.common_columns(_records(spark, data_dir), target_columns)


def value_filter(
    spark: SparkSession, data_dir: str, column: str = "value", above: float = 10, target_columns=rc.DEFAULT_TARGET_COLUMNS
) -> DataFrame:
    return rc.value_filter(rc.common_columns(_records(spark, data_dir), target_columns), column, above)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.infer_column_types(_records(spark, data_dir))


def record_reconcile_load(
    spark: SparkSession, data_dir: str, target_columns=rc.DEFAULT_TARGET_COLUMNS, out_dir: str | None = None
) -> DataFrame:
    """Project the extract to the target's shared columns, keep value > 10, write CSV and its lineage.

    With no shared column nothing is written and no rows return. The lineage
    entry (input schema and written schema) goes to its own folder. Returns
    the written CSV read back with the written schema.
    """
    folder = run_folder(spark, "record-reconcile-load", out_dir)
    source = _records(spark, data_dir)
    projected = rc.common_columns(source, target_columns)
    if not projected.columns:
        return projected.limit(0)
    rows = rc.value_filter(projected)
    data_path = f"{folder}/data"
    csv_sink(rows, data_path, NULL_MARKER)
    entry = {
        "job": "record_reconcile_load",
        "output": data_path,
        "input_schema": [{"name": f.name, "type": f.dataType.simpleString()} for f in source.schema.fields],
        "written_schema": [{"name": f.name, "type": f.dataType.simpleString()} for f in rows.schema.fields],
    }
    spark.createDataFrame([(json.dumps(entry),)], "entry string").write.mode("overwrite").text(f"{folder}/lineage")
    text = read_csv_text(spark, data_path, rows.columns, NULL_MARKER)
    return text.select(*[text[f"`{f.name}`"].cast(f.dataType).alias(f.name) for f in rows.schema.fields])


def csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the extract as header CSV (overwrite) and read it back typed as inference says."""
    folder = run_folder(spark, "csv-roundtrip", out_dir)
    source = _records(spark, data_dir)
    path = f"{folder}/data"
    csv_sink(source, path)
    types = {r["column_name"]: r["data_type"] for r in rc.infer_column_types(source).orderBy("position").collect()}
    return read_csv_typed(spark, path, types)


def record_type_extracts(spark: SparkSession, data_dir: str, tags=COLUMN_TYPES, rec_type: int = 9000, out_dir: str | None = None) -> DataFrame:
    """Write the extract as one dataset per record type, each with its own columns, and return one of them."""
    folder = run_folder(spark, "record-type-extracts", out_dir)
    written = {
        kind: write_table(columns, f"{folder}/intermediate-{kind}-extract") for kind, columns in rc.record_type_columns(_records(spark, data_dir), tags).items()
    }
    return written[rec_type]


def typed_account_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the extract with real dates and numbers; records whose date or rate can't be read go to a quarantine as they came."""
    folder = run_folder(spark, "typed-account-load", out_dir)
    source = _records(spark, data_dir)
    read = write_table(extracts.typed_accounts(source), f"{folder}/read")
    read.where("not readable").select(source.columns).write.mode("overwrite").parquet(f"{folder}/quarantine")
    typed = {"opened": F.col("opened_date"), "rate": F.col("rate_number"), "currency": F.upper(strip_space(F.col("currency")))}
    return write_table(read.where("readable").select([typed.get(c, F.col(c)).alias(c) for c in source.columns]), f"{folder}/accounts")


def extract_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks, distinct values and bounds of every column of the extract, per record type."""
    return extracts.quality_profile(_records(spark, data_dir))


def joinable_columns(spark: SparkSession, data_dir: str, tables=JOINED_TABLES) -> DataFrame:
    """Columns of different tables that hold the same values."""
    return joinable.joinable_columns({name: read_table(spark, data_dir, name) for name in tables})
