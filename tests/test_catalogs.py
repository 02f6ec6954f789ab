"""JSON catalogs (merge, diff, shapes) and wide sheets against a brute-force CSV parse."""

import csv
import io
import json
import os
from tidemark.sources.sheets import wide_sheet_catalog

DOC_SCHEMA = "doc_id bigint, namespace string, source_path string, version int, loaded_at timestamp, body string"


def _docs(spark, bodies):
    return spark.createDataFrame(
        [(i, "n", f"p{i}", i, None, b) for i, b in enumerate(bodies, start=1)], DOC_SCHEMA
    )


def _expected_wide(row):
    text = row.content.lstrip("\ufeff")
    lines = text.replace("\r\n", "\n").split("\n")
    while lines and lines[-1] == "":
        lines.pop()
    cells = [next(csv.reader(io.StringIO(x))) if x else [""] for x in lines]
    header = cells[0]
    annotations = cells[1:3] if row.tier == "output" else cells[1:2]
    if any(len(a) > len(header) for a in annotations):
        return None
    out = []
    for i, name in enumerate(header):
        def cell(k):
            return cells[k][i] if len(cells) > k and i < len(cells[k]) else None
        if row.tier == "output":
            rec, typ = cell(1), cell(2)
            rec_type = int(rec) if rec is not None and rec.strip() != "" else None
        else:
            typ, rec_type = cell(1), row.sheet_rec_type
        typ = typ if typ is not None and typ.strip() != "" else None
        out.append((row.namespace, row.dataset, row.tier, i + 1, name, typ, rec_type))
    return out


def test_wide_sheets_match_a_csv_parse(spark, data_root):
    for scale in ("sf0.01", "odd"):
        sheets = spark.read.parquet(os.path.join(data_root, scale, "wide_sheets.parquet"))
        catalog, quarantine = wide_sheet_catalog(sheets)
        want, rejected = set(), set()
        for row in sheets.collect():
            rows = _expected_wide(row)
            if rows is None:
                rejected.add(row.dataset)
            else:
                want.update(rows)
        got = {tuple(r) for r in catalog.collect()}
        assert got == want
        assert {r.dataset for r in quarantine.collect()} == rejected
        assert catalog.count() == len(want)


def test_wide_sheet_quoting_and_rejection(spark):
    rows = [
        ("p1", "n", "n.out", "output", None, '\ufeffa,"b,c","d""e"\r\n9000,,9004\r\nint," x ",\r\n', None),
        ("p2", "n", "n.stg", "staging", 9000, "a,b\nint,date,extra\n", None),
    ]
    sheets = spark.createDataFrame(
        rows, "sheet_path string, namespace string, dataset string, tier string, sheet_rec_type int, content string, loaded_at timestamp"
    )
    catalog, quarantine = wide_sheet_catalog(sheets)
    got = sorted(tuple(r) for r in catalog.collect())
    assert got == [
        ("n", "n.out", "output", 1, "a", "int", 9000),
        ("n", "n.out", "output", 2, "b,c", " x ", None),
        ("n", "n.out", "output", 3, 'd"e', None, 9004),
    ]
    assert [r.dataset for r in quarantine.collect()] == ["n.stg"]


def test_very_wide_sheet_is_read_whole(spark):
    names = [f"c{i}" if i % 7 else f'"c,{i}"' for i in range(20000)]
    types = ["int" if i % 3 else "" for i in range(20000)]
    content = ",".join(names) + "\n" + ",".join(types) + "\n"
    sheets = spark.createDataFrame(
        [("p", "n", "n.stg", "staging", 9000, content, None)],
        "sheet_path string, namespace string, dataset string, tier string, sheet_rec_type int, content string, loaded_at timestamp",
    )
    catalog, _ = wide_sheet_catalog(sheets)
    rows = {r.ordinal: r for r in catalog.collect()}
    assert len(rows) == 20000
    assert rows[1].column_name == "c,0" and rows[2].column_name == "c1" and rows[2].data_type == "int"
    assert rows[20000].column_name == "c,19999" and rows[19999].column_name == "c19998" and rows[4].data_type is None
