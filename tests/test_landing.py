"""The hand-worked landing case: rules, dates, batches, report and gate. File names are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import landing as ld

RULES = [
    ("r", 1, "AccountExtract", r"AccountExtract_(\d{4})_(\d{8})\.txt"),
    ("r", 2, "TransactionExtract", r"TransactionExtract_(\d{4})_(\d{8})\.txt"),
    ("r", 3, "GLExtract", r"GLExtract_(\d{4})_(\d{8})\.txt"),
]
NAMES = [
    "AccountExtract_0001_20240308.txt", "TransactionExtract_0001_20240308.txt", "GLExtract_0001_20240308.txt",
    "GLExtract_0001_20240310.txt", "GLExtract_0002_20240310.txt", "GLExtract_0003_20240310.txt",
    "AccountExtract_0002_20240309.txt", "GLExtract_0004_20240309.txt",
    "AccountExtract_0003_20240307.txt", "TransactionExtract_0003_20240307.txt", "GLExtract_0005_20240307.txt",
    "GLExtract_0006_20240307.txt",
    "GLExtract_0001_20240311.txt", "GLExtract_0001_20240308.csv",
]


@pytest.fixture()
def landing(spark):
    when = dt.datetime(2024, 3, 10, 6, 0)
    keys = [f"in/z1/{n}" for n in NAMES] + ["in/z1/sub/", "in/z1/AccountExtract_0001_20240308.txt", "other/x.txt",
                                            "in/z3/AccountExtract_0001_20240308.txt", "in/z3/GLExtract_0001_20240308.txt",
                                            "in/z3/TransactionExtract_0001_20240308.txt"]
    files = spark.createDataFrame(
        [(k, "b", 1, when, "e") for k in keys],
        "object_key string, bucket string, size_bytes bigint, last_modified timestamp, etag string",
    )
    zones = spark.createDataFrame(
        [("z1", "b", "in/z1/", "r", 3), ("z2", "b", "in/z2/", "r", 3), ("z3", "b", "in/z3", "r", 3)],
        "zone string, bucket string, prefix string, rule_set string, expected_count int",
    )
    rules = spark.createDataFrame(RULES, "rule_set string, priority int, rule string, pattern string")
    listing = ld.landing_listing(files, zones)
    return zones, listing, ld.check_files(listing, rules)


def test_listing(landing):
    _, listing, _ = landing
    names = {(r.zone, r.name) for r in listing.collect()}
    assert ("z1", "sub/") not in names and len([n for z, n in names if z == "z1"]) == 14
    # A prefix without its trailing slash keeps the slash in the name.
    assert ("z3", "/GLExtract_0001_20240308.txt") in names


def test_batches_and_report(landing):
    zones, _, checked = landing
    as_of = F.lit("20240310")
    batch = ld.batches(checked, as_of)
    got = {r.file_date: (r.n_files, r.accepted) for r in batch.filter("zone = 'z1'").collect()}
    assert got == {"20240307": (4, False), "20240308": (3, True), "20240309": (2, False), "20240310": (3, True)}
    order = [(r.file_date, r.batch_no) for r in ld.accepted_batches_in_order(batch).filter("zone = 'z1'").orderBy("batch_no").collect()]
    assert order == [("20240308", 1), ("20240310", 2)]
    assert {r.name for r in ld.future_dated_files(checked, as_of).collect()} == {"GLExtract_0001_20240311.txt"}
    report = {r.zone: r for r in ld.precheck_report(zones, checked, batch, as_of).collect()}
    z1 = report["z1"]
    assert (z1.status, z1.n_unmatched, z1.n_future, z1.n_accepted, z1.n_skipped, z1.first_accepted) == (206, 1, 1, 2, 2, "20240308")
    assert z1.errors == ["File 'GLExtract_0001_20240308.csv' does not match any naming convention."]
    assert (report["z2"].status, report["z2"].n_files, report["z2"].errors) == (200, 0, [])
    assert report["z3"].status == 206


def test_strict_gate(landing):
    zones, _, checked = landing
    gate = {r.zone: r for r in ld.strict_gate(zones, checked).collect()}
    assert gate["z1"].reason == "File count mismatch: Expected 3, Found 14" and not gate["z1"].passed
    assert gate["z2"].reason == "File count mismatch: Expected 3, Found 0"


def test_backfill_equals_daily_runs(landing):
    zones, _, checked = landing
    back = ld.precheck_backfill(zones, checked, F.lit("20240306"), F.lit("20240312"))
    assert back.count() == 7 * 3
    for day in ["20240306", "20240308", "20240310", "20240312"]:
        daily = ld.precheck_report(zones, checked, ld.batches(checked, F.lit(day)), F.lit(day))
        want = {(r.zone, r.status, r.n_future, r.n_accepted, r.n_skipped) for r in daily.collect()}
        have = {(r.zone, r.status, r.n_future, r.n_accepted, r.n_skipped) for r in back.filter(F.col("as_of") == day).collect()}
        assert have == want


def test_backfill_covers_every_day_since_the_first_arrival(spark, data_root):
    from tidemark.plans import landing as plans

    folder = f"{data_root}/sf0.01"
    arrived = spark.read.parquet(f"{folder}/landing_files.parquet").agg(F.date_format(F.min("last_modified"), "yyyyMMdd")).first()[0]
    days = {r.as_of for r in plans.precheck_backfill(spark, folder).select("as_of").distinct().collect()}
    first, last = (dt.datetime.strptime(d, "%Y%m%d") for d in (min(days), max(days)))
    assert min(days) == arrived
    assert len(days) == (last - first).days + 1 > 30


def test_each_file_is_in_exactly_one_class(spark, data_root):
    from tidemark.plans.landing import Landing

    land = Landing(spark, f"{data_root}/sf0.01")
    checked = land.checked()
    as_of = F.lit("20251201")
    n = checked.count()
    unmatched = checked.filter("rule is null").count()
    future = ld.future_dated_files(checked, as_of).count()
    dated = ld.batches(checked, as_of).agg(F.sum("n_files")).first()[0]
    assert unmatched + future + dated == n
