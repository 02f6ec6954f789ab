"""Header CSV tables read with types inferred from their values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.reconcile import infer_column_types
from tidemark.sinks.csv_files import CSV_OPTIONS, read_csv_typed


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 header CSV and type each column from its values (see ``infer_column_types``).

    One pass reads the cells as text and infers the types; only the column
    names and their types (one row per column) reach the driver.
    """
    header = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(path).columns
    text = read_csv_typed(spark, path, {c: "string" for c in header})
    types = {r["column_name"]: r["data_type"] for r in infer_column_types(text).orderBy("position").collect()}
    return read_csv_typed(spark, path, types)
