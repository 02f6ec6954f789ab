"""Whole jobs: what they write besides their result, and restarts."""

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from tidemark.operators import landing as ld
from tidemark.plans import sheets
from tidemark.streaming import arrivals
from tidemark.streaming.common import parquet_stream


def test_sheet_lineage_job_writes_edges_archive_and_receipts(spark, data_root, out_dir):
    path = f"{data_root}/sf0.001"
    events = sheets.sheet_lineage_events(spark, path, out_dir=out_dir)
    folder = f"{out_dir}/sheet-lineage-events"
    receipts = spark.read.parquet(f"{folder}/receipts")
    assert receipts.count() == events.count() and receipts.filter("not delivered").count() == 0
    assert spark.read.parquet(f"{folder}/edges").count() == sheets.sheet_column_lineage(spark, path).count()
    documents = [json.loads(r.value) for r in spark.read.text(f"{folder}/archive").collect()]
    assert sum(len(d) for d in documents) == events.count()
    outbox = [json.loads(line) for f in glob.glob(f"{folder}/outbox/*.txt") for line in open(f, encoding="utf-8")]
    assert sorted(e["run"]["runId"] for e in outbox) == sorted(json.loads(r.payload)["run"]["runId"] for r in events.collect())


def test_prefix_is_removed_once_from_the_front(spark):
    when = dt.datetime(2026, 1, 1)
    files = spark.createDataFrame(
        [("a/a/a/F_0001_20260101.txt", "b", 1, when, "e"), ("x/a/F.txt", "b", 1, when, "e")],
        "object_key string, bucket string, size_bytes bigint, last_modified timestamp, etag string",
    )
    zones = spark.createDataFrame([("z", "b", "a/", "r", 1)], "zone string, bucket string, prefix string, rule_set string, expected_count int")
    assert [r.name for r in ld.landing_listing(files, zones).collect()] == ["a/a/F_0001_20260101.txt"]


def _arrive(df, feed, name):
    """Drop the rows of ``df`` into the feed folder as new files named after ``name``."""
    staging = f"{feed}-staging/{name}"
    df.write.parquet(staging)
    os.makedirs(feed, exist_ok=True)
    for part in sorted(os.listdir(staging)):
        if part.endswith(".parquet"):
            os.replace(os.path.join(staging, part), os.path.join(feed, f"{name}-{part}"))


def test_landing_arrivals_resume_after_a_stop(spark, data_root, out_dir):
    path = f"{data_root}/sf0.001"
    files = spark.read.parquet(f"{path}/landing_files.parquet")
    zones = spark.read.parquet(f"{path}/landing_zones.parquet")
    rules = spark.read.parquet(f"{path}/naming_rules.parquet")
    feed = f"{out_dir}/feed"
    early = F.col("last_modified") < F.lit(dt.datetime(2025, 12, 1))
    _arrive(files.filter(early), feed, "early")
    log, state, ckpt = f"{out_dir}/log", f"{out_dir}/state", f"{out_dir}/ckpt"
    query = arrivals.start_arrivals(parquet_stream(spark, feed, files.schema, 1), zones, rules, "20260101", log, state, ckpt)
    query.processAllAvailable()
    query.stop()
    # Later objects, and a repeat of the whole listing, arrive while the job is stopped.
    _arrive(files.filter(~early), feed, "late")
    _arrive(files, feed, "repeat")
    result = arrivals.run_arrivals(parquet_stream(spark, feed, files.schema, 1), zones, rules, "20260101", log, state, ckpt)
    batch = ld.complete_batches(ld.batches(ld.check_files(ld.landing_listing(files, zones), rules), F.lit("20260101")))
    assert rows_of_spark(result) == rows_of_spark(batch)
    assert os.path.isdir(log)


def test_receipts_cover_every_event_in_order(spark, data_root, out_dir):
    from tests.test_delivery import RecordingTransport

    path = f"{data_root}/sf0.001"
    receipts = sheets.lineage_event_receipts(spark, path, out_dir=out_dir, transport=RecordingTransport(f"{out_dir}/sent"))
    events = sheets.run_events(spark, path)
    assert receipts.count() == events.count()
    assert {(r.namespace, r.job_output, r.seq) for r in receipts.collect()} == {
        (r.namespace, r.job_output, r.seq) for r in events.collect()
    }
    assert receipts.filter("not delivered").count() == 0
