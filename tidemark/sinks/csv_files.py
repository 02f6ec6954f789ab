"""Header CSV files: writing with RFC 4180 quoting and reading back with chosen types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"'}
# Spark trims cells on write by default; text must reach the file unchanged.
WRITE_OPTIONS = {**CSV_OPTIONS, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


# Marker for null cells when empty text must stay apart from null: control characters that no cell holds.
NULL_MARKER = "\x1anull\x1a"


def csv_sink(df: DataFrame, path: str, null_marker: str | None = None) -> None:
    """Write ``df`` as header CSV, replacing ``path``; quotes inside cells are doubled.

    By default a null and an empty text are both read back as null; with a
    ``null_marker`` nulls are written as that marker and empty text stays empty.
    """
    writer = df.write.mode("overwrite").options(**WRITE_OPTIONS)
    if null_marker is not None:
        writer = writer.option("nullValue", null_marker)
    writer.csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str], null_marker: str | None = None) -> DataFrame:
    """Read a header CSV with every column as text (cells may span lines inside quotes)."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema)
    if null_marker is not None:
        reader = reader.option("nullValue", null_marker)
    return reader.csv(path)


def read_csv_typed(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Read a header CSV and cast each column to ``types[name]``; empty text reads as null.

    A cell that does not fit its column's type fails the read.
    """
    text = read_csv_text(spark, path, list(types))
    return text.select(
        *[F.nullif(F.col(f"`{c}`"), F.lit("")).cast(t).alias(c) for c, t in types.items()]
    )
