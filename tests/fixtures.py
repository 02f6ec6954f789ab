"""Small tables built by the tests. All values are made up for the tests."""

import datetime as dt

SHEET_SCHEMA = (
    "sheet_path string, namespace string, dataset string, tier string, sheet_rec_type int, line_no int, "
    "column_name string, data_type string, rec_type int, mapping string, join_condition string, details string, "
    "loaded_at timestamp"
)
LOADED = dt.datetime(2026, 1, 5, 8, 0)


def line(path, ns, ds, tier, srt, n, col, typ=None, rt=None, mp=None, jc=None, det=None):
    return (path, ns, ds, tier, srt, n, col, typ, rt, mp, jc, det, LOADED)


def account_pipeline(ns="acct"):
    """The hand-worked account pipeline: one output sheet, staging 9000 and 9005, transposed 9005."""
    o, s0, s5, t5 = f"{ns}/out.csv", f"{ns}/stg9000.csv", f"{ns}/stg9005.csv", f"{ns}/tsp9005.csv"
    out, stg0, stg5, tsp5 = f"{ns}.out", f"{ns}.stg9000", f"{ns}.stg9005", f"{ns}.tsp9005"
    return [
        line(o, ns, out, "output", None, 1, "acct_id", " varchar2(20) ", 9000, "Direct Mapping", None, "Account number"),
        line(o, ns, out, "output", None, 2, "acct_key", "varchar2(40)", 9000, "Composite", "acct_id, branch", ""),
        line(o, ns, out, "output", None, 3, "branch", "char(4)", 9000, "Direct Mapping", None, None),
        line(o, ns, out, "output", None, 4, "rate", "number(5,2)", 9005, "Direct Mapping", None, None),
        line(o, ns, out, "output", None, 5, "opened", "date", 9005, "Direct Mapping", None, None),
        line(o, ns, out, "output", None, 6, "note", "", 9000, "Derived", None, None),
        line(s0, ns, stg0, "staging", 9000, 1, "acct_id", "varchar2(20)"),
        line(s0, ns, stg0, "staging", 9000, 2, "branch", "char(4)"),
        line(s0, ns, stg0, "staging", 9000, 3, "legacy", "number"),
        line(s5, ns, stg5, "staging", 9005, 1, "rate", "number(5,2)"),
        line(s5, ns, stg5, "staging", 9005, 2, "opened", "date"),
        line(t5, ns, tsp5, "transposed", 9005, 1, "rate", "number(5,2)", None, "Direct Mapping"),
    ]
