"""Type inference, the CSV round trip and the load job. Account values are made up for the tests."""

import datetime as dt
import math

from tidemark.operators import reconcile as rc
from tidemark.plans import reconcile as plans

SCHEMA = "record_id bigint, a string, b string, c string, d string, e string, f string, g string"


def test_inference_rules(spark):
    rows = [
        (1, "007", "12345678901", "1.5e3", "TRUE", "2024-02-29", " 5", ""),
        (2, "-3", "+2", "-2", "false", "2024-03-01", "6", None),
        (3, None, "", "4", "False", None, "7", None),
    ]
    got = {r.column_name: r.data_type for r in rc.infer_column_types(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"record_id": "bigint", "a": "int", "b": "bigint", "c": "double", "d": "boolean", "e": "date",
                   "f": "string", "g": "string"}
    bad_date = spark.createDataFrame([(1, "2023-02-30")], "record_id bigint, a string")
    assert {r.column_name: r.data_type for r in rc.infer_column_types(bad_date).collect()}["a"] == "string"


def test_csv_roundtrip_restores_values(spark, data_root, out_dir):
    for scale in ("sf0.001", "odd"):
        path = f"{data_root}/{scale}"
        source = spark.read.parquet(f"{path}/account_records.parquet")
        types = {r.column_name: r.data_type for r in rc.infer_column_types(source).collect()}
        back = plans.csv_roundtrip(spark, path, out_dir=out_dir)
        assert back.count() == source.count()
        assert {f.name: f.dataType.simpleString() for f in back.schema.fields} == types

        def key(row):
            return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)

        def expected(row):
            out = []
            for name, value in zip(source.columns, row):
                if isinstance(value, str):
                    value = None if value == "" else value
                    if value is not None and types[name] in ("int", "bigint"):
                        value = int(value)
                out.append(value)
            return key(out)

        assert sorted(map(key, back.collect()), key=repr) == sorted(map(expected, source.collect()), key=repr)


def test_load_job_keeps_text_and_filters_value(spark, data_root, out_dir):
    path = f"{data_root}/odd"
    loaded = plans.record_reconcile_load(spark, path, out_dir=out_dir)
    expected = plans.value_filter(spark, path)
    assert loaded.columns == ["record_id", "acct_id", "branch", "value", "currency"]
    assert loaded.exceptAll(expected).count() == 0 and expected.exceptAll(loaded).count() == 0
    assert plans.record_reconcile_load(spark, path, target_columns=["nothing"], out_dir=out_dir).count() == 0
    no_value = plans.value_filter(spark, path, target_columns=["acct_id"])
    assert no_value.count() == spark.read.parquet(f"{path}/account_records.parquet").count()


def test_digits_and_markers_survive_a_csv_file(spark, out_dir):
    from tidemark.sinks.csv_files import NULL_MARKER, csv_sink, read_csv_text

    rows = [("12345678901234567890123", "1", "\\N"), ("1", "12\n", ""), ("2", "3", None)]
    table = spark.createDataFrame(rows, "big string, broken string, marker string")
    assert [r.data_type for r in rc.infer_column_types(table).orderBy("position").collect()] == ["string", "string", "string"]
    for _ in range(2):
        csv_sink(table, f"{out_dir}/t", NULL_MARKER)
    back = read_csv_text(spark, f"{out_dir}/t", table.columns, NULL_MARKER)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_record_type_extracts_keep_every_row(spark, data_root, out_dir):
    path = f"{data_root}/odd"
    records = spark.read.parquet(f"{path}/account_records.parquet")
    extract = plans.record_type_extracts(spark, path, out_dir=out_dir)
    assert extract.exceptAll(records.select("record_id", "acct_id", "branch", "currency", "status")).count() == 0
    for kind, columns in {9004: ["value"], 9005: ["opened", "rate"], 9019: ["note"]}.items():
        written = spark.read.parquet(f"{out_dir}/record-type-extracts/intermediate-{kind}-extract")
        assert written.columns == columns and written.count() == records.count() == extract.count()


def test_typed_accounts_read_or_reject_cells(spark):
    """Made-up cells: what they are read as, or that their record is not readable."""
    from tidemark.operators.extracts import typed_accounts

    day = dt.date(2024, 2, 29)
    cases = [
        ("2024-02-29", "1.5", day, 1.5, True), (" 29/02/2024 ", "+07", day, 7.0, True), ("", "N/A", None, None, True), (None, None, None, None, True),
        ("2023-02-29", "1", None, 1.0, False), ("29/2/2024", "1", None, 1.0, False), ("n/a", "1.", None, None, False), ("n/a", "1e3", None, None, False),
    ]
    records = spark.createDataFrame([(k, a, b) for k, (a, b, *_) in enumerate(cases)] * 2, "record_id long, opened string, rate string")
    rows = typed_accounts(records).orderBy("record_id").collect()
    assert [(r.opened_date, r.rate_number, r.readable) for r in rows] == [tuple(c[2:]) for c in cases]
