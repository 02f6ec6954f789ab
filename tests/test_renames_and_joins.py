"""Renamed columns, joinable columns and name shapes against plain Python."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from tidemark.operators.deliveries import naming_rule_suggestions
from tidemark.operators.joinable import joinable_columns
from tidemark.plans import landing, reconcile

DIFF = "namespace string, dataset string, from_version int, to_version int, column_name string, change string, old_type string, new_type string"


def plain_renames(rows, least):
    pieces = lambda n: {n.lower()[i : i + 2] for i in range(max(1, len(n) - 1))}
    found = []
    for key, group in itertools.groupby(sorted(rows, key=lambda r: r[:4]), key=lambda r: r[:4]):
        group = list(group)
        removed, added = ([r[4] for r in group if r[5] == change and r[4]] for change in ("removed", "added"))
        pairs = []
        for a, b in itertools.product(removed, added):
            similarity = 2 * len(pieces(a) & pieces(b)) / (len(pieces(a)) + len(pieces(b)))
            if similarity >= least:
                pairs.append((-similarity, a, b))
        while pairs:
            s, a, b = min(pairs)
            found.append((*key, a, b, -s))
            pairs = [p for p in pairs if p[1] != a and p[2] != b]
    return sorted(found)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_joinable_columns_of_all_tables(spark, data_root, name):
    held = {}
    for table in reconcile.JOINED_TABLES:
        rows = spark.read.parquet(f"{data_root}/{name}/{table}.parquet")
        for column, kind in rows.dtypes:
            if kind in ("string", "int", "bigint"):
                held[table, column] = kind == "string", {r[0] for r in rows.select(column).distinct().collect()} - {None}
    expected = {
        (*a, *b, len(x), len(x & y), len(x & y) / len(x)) for (a, (s, x)), (b, (t, y)) in itertools.permutations(held.items(), 2) if a[0] != b[0] and s == t and x & y
    }
    assert {tuple(r) for r in reconcile.joinable_columns(spark, f"{data_root}/{name}").collect()} == expected


def test_joinable_columns_of_tables_without_any(spark):
    only = spark.createDataFrame([(1.5,)], "x double")
    assert joinable_columns({"a": only, "b": only}).count() == 0


def test_suggested_patterns_accept_their_shape_only(spark, data_root):
    land = landing.Landing(spark, f"{data_root}/odd")
    names = [r.name for r in land.checked().where("rule is null").select("name").collect()]
    rows = landing.naming_rule_suggestions(spark, f"{data_root}/odd").collect()
    assert sum(r.n_files for r in rows) == len(names)
    shape = lambda name: re.sub("[0-9]", "9", name)
    for r in rows:
        assert shape(r.example) == r["shape"]
        dated = re.search(r"(?<![0-9])[0-9]{8}(?![0-9])", r.example)
        assert (r.pattern is None) == (dated is None)
        if dated:
            assert re.fullmatch(r.pattern, r.example)[2] == dated[0]
            assert all((re.fullmatch(r.pattern, n) is not None) == (shape(n) == r["shape"]) for n in names)


def test_patterns_of_names_with_special_characters(spark):
    names = ["a.b+(1)_20260101.c$v", "x^[20260101]{2}|*?", "no date 123456789", "\\d 12345678\n"]
    rows = spark.createDataFrame([("z", "r", n) for n in names], "zone string, rule_set string, name string")
    patterns = {r.example: r.pattern for r in naming_rule_suggestions(rows).collect()}
    assert patterns["no date 123456789"] is None
    for name in names[:2] + names[3:]:
        assert re.fullmatch(patterns[name], name)[2] in ("20260101", "12345678")
        row = spark.createDataFrame([(name, patterns[name])], "name string, pattern string")
        assert row.select(F.regexp_like("name", F.concat(F.lit(r"\A(?:"), "pattern", F.lit(r")\z")))).first()[0]
