"""Raw long-sheet files, header CSV scans and projection by record type. Sheet content is made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators.reconcile import project_rec_type
from tidemark.plans.sheets import load_sheet_files
from tidemark.sinks.csv_files import csv_sink
from tidemark.sources.csv_tables import csv_scan
from tidemark.sources.sheets import long_sheet_catalog, long_sheet_rows, sheet_texts

OUT_SHEET = (
    "Column Name,Data Type,Rec_type,Mapping,Join Condition,Details\n"
    "acct_id, varchar2(20) ,9000,Direct Mapping,,Account number\n"
    'acct_key,varchar2(40),9000,Composite,"acct_id, branch",\n'
    "note,,,Derived,,\n"
)
# Another column order, one optional column missing and the alternative spelling of the name header.
STG_SHEET = "Details,Column_name,Data Type\r\nid of account,acct_id,varchar2(20)\r\n,branch,char(4)\r\n"


def test_long_sheet_files_bind_cells_by_header(spark, tmp_path):
    """Cells are text as delivered (empty stays empty); absent headers and blank record types give null."""
    (tmp_path / "out.csv").write_text(OUT_SHEET, encoding="utf-8")
    (tmp_path / "stg.csv").write_text("\ufeff" + STG_SHEET, encoding="utf-8")
    texts = sheet_texts(spark, str(tmp_path / "*.csv"))
    meta = texts.select(
        "sheet_path",
        "content",
        F.lit("p").alias("namespace"),
        F.when(F.col("sheet_path").endswith("out.csv"), "p.out").otherwise("p.stg").alias("dataset"),
        F.when(F.col("sheet_path").endswith("out.csv"), "output").otherwise("staging").alias("tier"),
        F.when(F.col("sheet_path").endswith("stg.csv"), 9000).cast("int").alias("sheet_rec_type"),
        F.lit(dt.datetime(2026, 1, 1)).alias("loaded_at"),
    )
    catalog = long_sheet_catalog(long_sheet_rows(meta))[0]
    got = sorted(
        (r.dataset, r.ordinal, r.column_name, r.data_type, r.rec_type, r.mapping, r.join_condition, r.description)
        for r in catalog.collect()
    )
    assert got == [
        ("p.out", 1, "acct_id", " varchar2(20) ", 9000, "Direct Mapping", "", "Account number"),
        ("p.out", 2, "acct_key", "varchar2(40)", 9000, "Composite", "acct_id, branch", ""),
        ("p.out", 3, "note", "", None, "Derived", "", ""),
        ("p.stg", 1, "acct_id", "varchar2(20)", 9000, None, None, "id of account"),
        ("p.stg", 2, "branch", "char(4)", 9000, None, None, ""),
    ]


def test_sheet_files_load_into_one_catalog(spark, tmp_path):
    """Quoted line breaks stay in their cell, nameless lines keep their place, and a file without names is rejected."""
    files = tmp_path / "files"
    files.mkdir()
    (files / "out.csv").write_text('Details,Column Name,Rec_type\r\n"two\nlines, ""quoted""",rate ,7\r\nno name,,7\r\n\r\n,a"b,\r\n', newline="")
    (files / "stg.csv").write_text('Data Type,Column_name\n"' + "x" * 200_000 + '",rate\nshort\n')
    (files / "bad.csv").write_text("Name,Data Type\nrate,int\n")
    when = dt.datetime(2026, 1, 1)
    sheets = spark.createDataFrame(
        [(f"file://{files}/{n}.csv", n, when, "p", f"p.{n}", tier, r) for n, tier, r in (("out", "output", None), ("stg", "staging", 9), ("bad", "staging", 9))],
        "file string, sheet_path string, loaded_at timestamp, namespace string, dataset string, tier string, sheet_rec_type int",
    )
    catalog = load_sheet_files(spark, str(files), sheets, str(tmp_path / "target"))
    got = {(r.sheet_path, r.ordinal): (r.column_name, r.data_type, r.rec_type, r.description) for r in catalog.collect()}
    assert got == {
        ("out", 1): ("rate ", None, 7, 'two\nlines, "quoted"'),
        ("out", 4): ('a"b', None, None, None),
        ("stg", 1): ("rate", "x" * 200_000, 9, None),
    }
    written = lambda name: spark.read.parquet(f"{tmp_path}/target/sheet-files/{name}")
    assert [r.sheet_path for r in written("rejected_files").collect()] == ["bad"]
    assert sorted((r.sheet_path, r.line_no) for r in written("quarantine").collect()) == [("out", 2), ("out", 3), ("stg", 2)]


def test_csv_scan_infers_types(spark, data_root, tmp_path):
    source = spark.read.parquet(f"{data_root}/sf0.001/account_records.parquet")
    csv_sink(source, str(tmp_path / "accounts"))
    scanned = csv_scan(spark, str(tmp_path / "accounts"))
    types = dict(scanned.dtypes)
    assert types["record_id"] == "bigint" and types["acct_id"] == "bigint" and types["rate"] == "string"
    assert scanned.count() == source.count()


def test_project_rec_type(spark):
    data = spark.createDataFrame([(1, "a", "b", "c")], "id int, x string, y string, z string")
    catalog = spark.createDataFrame(
        [("o", "z", 9000), ("o", "x", 9000), ("o", "y", 9004), ("other", "id", 9000)],
        "dataset string, column_name string, rec_type int",
    )
    assert project_rec_type(data, catalog, 9000, "o").columns == ["x", "z"]


def test_long_quoted_cells_and_short_lines(spark):
    from tidemark.sources.sheets import long_sheet_rows

    long_cell = "x, " * 70_000
    content = f'Column Name,Data Type,Details\na,int,"{long_cell}"\nb\n'
    texts = spark.createDataFrame([("s", content)], "sheet_path string, content string").selectExpr(
        "*", "'n' namespace", "'d' dataset", "'staging' tier", "9000 sheet_rec_type", "timestamp'2026-01-01' loaded_at"
    )
    rows = [(r.column_name, r.data_type, r.details) for r in long_sheet_rows(texts).orderBy("line_no").collect()]
    assert rows == [("a", "int", long_cell), ("b", None, None)]
