"""Mapping sheets: long sheets (one row per line) and wide sheets (whole CSV text).

Both become rows of the ``catalog`` table: one row per sheet line or header
cell, with namespace, dataset, tier, ordinal, column name, declared type,
record type, mapping, join condition and description.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import strip_space

CATALOG_COLUMNS = [
    "namespace",
    "dataset",
    "tier",
    "ordinal",
    "column_name",
    "data_type",
    "rec_type",
    "mapping",
    "join_condition",
    "description",
]


def long_sheet_catalog(sheet_rows: DataFrame, drop_repeats: bool = True) -> tuple[DataFrame, DataFrame]:
    """Catalog rows and quarantined lines from long sheets.

    Exact repeated rows (a sheet appended twice in one load) count once. The
    record type of an output line is its own cell; other sheets carry theirs
    per sheet. Lines without a column name go to the quarantine.
    ``drop_repeats=False`` skips the de-duplication shuffle for callers that
    only take one line per name (repeats cannot change which line that is).
    """
    rows = sheet_rows.distinct() if drop_repeats else sheet_rows
    named = F.col("column_name").isNotNull() & (F.col("column_name") != "")
    catalog = rows.filter(named).select(
        "namespace",
        "dataset",
        "tier",
        F.col("line_no").cast("int").alias("ordinal"),
        "column_name",
        "data_type",
        F.when(F.col("tier") == "output", F.col("rec_type")).otherwise(F.col("sheet_rec_type")).cast("int").alias("rec_type"),
        "mapping",
        "join_condition",
        F.col("details").alias("description"),
    )
    quarantine = rows.filter(~named).select(
        "sheet_path", "namespace", "dataset", "tier", "line_no", "loaded_at", F.lit("missing column name").alias("reason")
    )
    return catalog, quarantine


# One CSV cell after its comma: a quoted cell (quotes inside doubled) or plain text.
# The possessive repeats keep the matcher from recursing on long quoted cells.
_CSV_CELL = r',("(?:[^"]++|"")*+"|[^,]*)'


def _csv_cells(line):
    """Split one CSV line into its cells in a single left-to-right scan, unquoting quoted cells.

    The line is read with a comma in front, so every cell, the first and
    empty ones included, is a match that starts with its own comma.
    """
    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_CELL), 1)
    return F.transform(
        cells,
        lambda c: F.when(
            c.startswith('"') & c.endswith('"') & (F.length(c) >= 2),
            F.regexp_replace(F.substr(c, F.lit(2), F.length(c) - 2), '""', '"'),
        ).otherwise(c),
    )


# One record of a CSV text after its line break; quoted cells may hold line breaks.
_CSV_TEXT_CELL = r'(?:"(?:[^"]++|"")*+")?+[^,\n]*+'
_CSV_RECORD = rf"\n({_CSV_TEXT_CELL}(?:,{_CSV_TEXT_CELL})*+)"


def _csv_records(content):
    """The records of a CSV text in order, blank lines included; a byte-order mark and line breaks at the end are left out."""
    text = F.regexp_replace(F.regexp_replace(content, r"\A\x{feff}", ""), r"[\r\n]++\z", "")
    return F.transform(F.regexp_extract_all(F.concat(F.lit("\n"), text), F.lit(_CSV_RECORD), 1), lambda r: F.regexp_replace(r, r"\r\z", ""))


# Header names of a long sheet: required column name, then the optional cells.
LONG_SHEET_HEADERS = {
    "column_name": ["Column Name", "Column_name"],
    "data_type": ["Data Type"],
    "rec_type": ["Rec_type"],
    "mapping": ["Mapping"],
    "join_condition": ["Join Condition"],
    "details": ["Details"],
}


def sheet_texts(spark, path: str) -> DataFrame:
    """Whole sheet files under ``path`` (a folder or glob) as (sheet_path, content), one row per file."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("sheet_path"), F.col("value").alias("content")
    )


def long_sheet_rows(texts: DataFrame) -> DataFrame:
    """Parse long sheets held as CSV text into sheet lines, binding cells to their own file's header.

    ``texts`` has sheet_path, content and the sheet's namespace, dataset,
    tier, sheet_rec_type and loaded_at. Each line's cells are looked up by
    header name, so files whose optional columns differ or come in another
    order are read correctly (a multi-file CSV read would bind by position).
    An absent optional header gives null; a blank record type gives null.
    Quoted cells may hold commas, quotes and line breaks.
    """
    lines = F.col("_records")
    with_lines = texts.withColumn("_records", _csv_records(F.col("content"))).select(
        "sheet_path", "namespace", "dataset", "tier", "sheet_rec_type", "loaded_at",
        _csv_cells(F.get(lines, 0)).alias("_header"),
        F.posexplode(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))).alias("_n", "_line"),
    )
    cells = with_lines.withColumn("_cells", _csv_cells(F.col("_line")))

    def cell(names):
        # A header that is absent has position 0, and a line may end before its last columns: both give null.
        return F.coalesce(*[F.get(F.col("_cells"), (F.array_position("_header", n) - 1).cast("int")) for n in names])

    rec_cell = cell(LONG_SHEET_HEADERS["rec_type"])
    return cells.select(
        "sheet_path", "namespace", "dataset", "tier", "sheet_rec_type",
        (F.col("_n") + 1).cast("int").alias("line_no"),
        cell(LONG_SHEET_HEADERS["column_name"]).alias("column_name"),
        cell(LONG_SHEET_HEADERS["data_type"]).alias("data_type"),
        F.nullif(F.trim(rec_cell), F.lit("")).try_cast("int").alias("rec_type"),
        cell(LONG_SHEET_HEADERS["mapping"]).alias("mapping"),
        cell(LONG_SHEET_HEADERS["join_condition"]).alias("join_condition"),
        cell(LONG_SHEET_HEADERS["details"]).alias("details"),
        "loaded_at",
    )


def sheets_with_names(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sheet texts into those whose header names the column-name column, and the rejected others."""
    header = _csv_cells(F.get(_csv_records(F.col("content")), 0))
    named = F.coalesce(F.arrays_overlap(header, F.array(*map(F.lit, LONG_SHEET_HEADERS["column_name"]))), F.lit(False))
    return texts.filter(named), texts.filter(~named)


def wide_sheet_catalog(wide_sheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Catalog rows and quarantined sheets from wide sheets held as CSV text.

    Line 1 holds the column names. An output sheet has record types on line 2
    and types on line 3; other sheets have types on line 2. A sheet whose
    annotation line has more cells than its header is rejected whole.
    """
    text = F.regexp_replace(F.col("content"), r"^\x{feff}", "")
    lines = F.split(F.regexp_replace(text, r"(\r?\n)+$", ""), r"\r?\n", -1)
    parsed = wide_sheets.select(
        "sheet_path",
        "namespace",
        "dataset",
        "tier",
        "sheet_rec_type",
        "loaded_at",
        _csv_cells(F.get(lines, 0)).alias("header"),
        _csv_cells(F.get(lines, 1)).alias("line2"),
        _csv_cells(F.get(lines, 2)).alias("line3"),
    )
    is_output = F.col("tier") == "output"
    too_wide = (F.coalesce(F.size("line2"), F.lit(0)) > F.size("header")) | (
        is_output & (F.coalesce(F.size("line3"), F.lit(0)) > F.size("header"))
    )
    quarantine = parsed.filter(too_wide).select(
        "sheet_path", "namespace", "dataset", "tier", "loaded_at",
        F.lit("annotation line has more cells than the header").alias("reason"),
    )
    good = parsed.filter(~too_wide)
    cells = good.select(
        "namespace", "dataset", "tier", "sheet_rec_type", "line2", "line3",
        F.posexplode("header").alias("pos", "column_name"),
    )
    rec_cell = F.get(F.col("line2"), F.col("pos"))
    type_cell = F.when(is_output, F.get(F.col("line3"), F.col("pos"))).otherwise(rec_cell)
    catalog = cells.select(
        "namespace",
        "dataset",
        "tier",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        "column_name",
        F.when(strip_space(type_cell) != "", type_cell).alias("data_type"),
        F.when(is_output, F.expr("try_cast(nullif(trim(get(line2, pos)), '') as int)"))
        .otherwise(F.col("sheet_rec_type"))
        .cast("int")
        .alias("rec_type"),
    )
    return catalog, quarantine
