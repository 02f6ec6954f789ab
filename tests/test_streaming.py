"""Streaming jobs fed in arrival order, stopped and resumed, against their batch results."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from tidemark.operators import landing as ld
from tidemark.operators import metrics as mx
from tidemark.streaming import arrivals, replay, retries, snapshots, state_table
from tidemark.streaming.common import parquet_stream, read_changes, run_until_caught_up, write_changes


def _feed(df, order_col, folder, parts, first=1, last=None):
    """Write slices ``first..last`` of ``df`` (in ``order_col`` order, ``parts`` slices) as one file each, oldest first."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(first, (last or parts) + 1):
        part_dir = f"{folder}-slices/slice={i:03d}"
        ranked.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("overwrite").parquet(part_dir)
        os.makedirs(folder, exist_ok=True)
        for name in os.listdir(part_dir):
            if name.endswith(".parquet"):
                os.replace(os.path.join(part_dir, name), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_metric_snapshots_survive_a_restart(spark, data_root, out_dir):
    samples = spark.read.parquet(f"{data_root}/odd/metric_samples.parquet")
    feed = _feed(samples, "received_at", f"{out_dir}/feed", 6, last=3)
    table, ckpt = f"{out_dir}/snapshots", f"{out_dir}/ckpt"
    first = parquet_stream(spark, feed, samples.schema, max_files_per_trigger=2)
    query = snapshots.start_snapshots(first, table, f"{out_dir}/log", ckpt)
    query.processAllAvailable()
    query.stop()
    # The rest of the samples arrive while the job is stopped.
    _feed(samples, "received_at", feed, 6, first=4)
    resumed = snapshots.run_snapshots(parquet_stream(spark, feed, samples.schema, max_files_per_trigger=1), table, f"{out_dir}/log", ckpt)
    window = F.window("ts", "60 seconds")
    batch = (
        samples.filter("value is not null").dropDuplicates([*mx.LABELS, "ts"])
        .groupBy(window.alias("w"), *mx.LABELS)
        .agg(F.max_by("value", "ts").alias("value"), F.count(F.lit(1)).alias("n_samples"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *mx.LABELS, "value", "n_samples")
    )
    assert rows_of_spark(resumed.select(*snapshots.SNAPSHOT_COLUMNS)) == rows_of_spark(batch)


def test_topic_replay_resumes_without_repeats(spark, data_root, out_dir):
    messages = spark.read.parquet(f"{data_root}/odd/topic_messages.parquet")
    feed = _feed(messages, "produced_at", f"{out_dir}/feed", 4, last=2)
    table, ckpt = f"{out_dir}/table", f"{out_dir}/ckpt"
    stream = parquet_stream(spark, feed, messages.schema, max_files_per_trigger=1)
    query = replay.topic_replay(stream, "ledger.postings", table, ckpt)
    query.processAllAvailable()
    query.stop()
    _feed(messages, "produced_at", feed, 4, first=3)
    out = replay.run_replay(parquet_stream(spark, feed, messages.schema, 1), "ledger.postings", table, ckpt)
    want = messages.filter("topic = 'ledger.postings'")
    assert rows_of_spark(out.select(*replay.MESSAGE_COLUMNS)) == rows_of_spark(want.select(*replay.MESSAGE_COLUMNS))


def test_landing_arrivals_count_repeated_listings_once(spark, data_root, out_dir):
    path = f"{data_root}/odd"
    files = spark.read.parquet(f"{path}/landing_files.parquet")
    zones = spark.read.parquet(f"{path}/landing_zones.parquet")
    rules = spark.read.parquet(f"{path}/naming_rules.parquet")
    # The listing arrives twice: every object is listed again in a later slice.
    feed = _feed(files.unionAll(files.withColumn("last_modified", F.col("last_modified"))), "last_modified", f"{out_dir}/feed", 5)
    state = arrivals.run_arrivals(
        parquet_stream(spark, feed, files.schema, 2), zones, rules, "20251231",
        f"{out_dir}/log", f"{out_dir}/state", f"{out_dir}/ckpt",
    )
    batch = ld.complete_batches(ld.batches(ld.check_files(ld.landing_listing(files, zones), rules), F.lit("20251231")))
    assert rows_of_spark(state) == rows_of_spark(batch)


def test_snapshots_count_samples_that_come_days_late(spark, out_dir):
    schema = "ts timestamp, metric string, job string, cluster string, instance string, topic string, name string, value double"
    late = [("2026-03-05 00:00:30", 1.0), ("2026-03-05 00:00:10", 2.0), ("2026-03-01 23:59:59", 3.0), ("2026-03-05 00:00:30", 1.0)]
    for ts, value in late:
        row = spark.createDataFrame([(None, "up", "j", None, "i", None, None, value)], schema).withColumn("ts", F.lit(ts).cast("timestamp"))
        row.coalesce(1).write.mode("append").parquet(f"{out_dir}/in")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{out_dir}/in")
    table = snapshots.run_snapshots(stream, f"{out_dir}/table", f"{out_dir}/log", f"{out_dir}/ckpt")
    rows = sorted((str(r.window_start), r.value, r.n_samples) for r in table.collect())
    assert rows == [("2026-03-01 23:59:00", 3.0, 1), ("2026-03-05 00:00:00", 1.0, 2)]


def test_arrivals_keep_zone_names_and_start_outside_all_zones(spark, out_dir):
    zones = spark.createDataFrame([("007", "b", "in/", "r", 1)], "zone string, bucket string, prefix string, rule_set string, expected_count int")
    rules = spark.createDataFrame([("r", 1, "any", r"(\w+)_(\d{8})\.csv")], "rule_set string, priority int, rule string, pattern string")
    schema = "object_key string, bucket string, size_bytes bigint, last_modified timestamp, etag string"
    for key in ("elsewhere/x_20260101.csv", "in/x_20260101.csv", "in/x_20260101.csv"):
        spark.sql(f"SELECT '{key}' object_key, 'b' bucket, 1L size_bytes, timestamp'2026-01-01' last_modified, 'e' etag").write.mode("append").parquet(f"{out_dir}/in")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{out_dir}/in")
    state = arrivals.run_arrivals(stream, zones, rules, "20261231", f"{out_dir}/log", f"{out_dir}/state", f"{out_dir}/ckpt")
    assert [(r.zone, r.file_date, r.n_files, r.accepted) for r in state.collect()] == [("007", "20260101", 1, True)]
    assert arrivals.read_state(spark, f"{out_dir}/none").count() == 0


def test_state_table_follows_offsets_over_batches(spark, out_dir):
    schema = "topic string, partition int, offset bigint, msg_key string, payload string, produced_at timestamp"
    told = [("a.state", 0, 5, "k", "new"), ("a.state", 0, 3, "k", "old"), ("a.state", 0, 6, "gone", None), ("a.state", 0, 4, "gone", "x"),
            ("a.state", 1, 1, "", ""), ("a.state", 1, 2, None, "no key"), ("a", 0, 9, "k", "other topic"), ("a.state", 0, 7, "back", None), ("a.state", 0, 8, "back", "null")]
    for row in told:
        spark.createDataFrame([(*row, None)], schema).coalesce(1).write.mode("append").parquet(f"{out_dir}/in")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(f"{out_dir}/in")
    table = state_table.run_state_table(stream, f"{out_dir}/changes", f"{out_dir}/ckpt")
    assert sorted((r.partition, r.msg_key, r.offset, r.payload) for r in table.collect()) == [(0, "back", 8, "null"), (0, "k", 5, "new"), (1, "", 1, "")]


def test_folded_state_table_equals_one_batch(spark, data_root, out_dir):
    messages = spark.read.parquet(f"{data_root}/odd/topic_messages.parquet")
    feed, changes = _feed(messages, F.xxhash64("partition", "offset"), f"{out_dir}/feed", 7), f"{out_dir}/changes"
    run_until_caught_up(state_table.start_state_table(parquet_stream(spark, feed, messages.schema, 1), changes, f"{out_dir}/ckpt", fold_every=3))
    keyed = messages.where("topic like '%.state' and msg_key is not null")
    expected = state_table.newest_per_key(keyed).where("payload is not null")
    assert rows_of_spark(state_table.read_state_table(spark, changes)) == rows_of_spark(expected)
    # Seven batches: the base stands for the first six, and the last is read beside it.
    assert {r.batch_id for r in read_changes(spark, changes).select("batch_id").distinct().collect()} == {5, 6}
    assert sorted(os.listdir(f"{changes}-base")) == ["upto=2", "upto=5"]


def test_a_stop_while_folding_loses_nothing(spark, out_dir):
    newest = lambda log: log.groupBy("k").agg(F.max_by("v", "batch_id").alias("v"))
    change = lambda n: spark.createDataFrame([(n % 3, n), (7, n)], "k int, v int")

    def stopped(log):
        raise RuntimeError("stopped")

    for n in range(10):
        if n in (3, 7):
            with pytest.raises(RuntimeError):
                write_changes(change(n), f"{out_dir}/log", n, stopped, 4)
            assert {r.k: r.v for r in newest(read_changes(spark, f"{out_dir}/log")).collect()}[7] == n
        write_changes(change(n), f"{out_dir}/log", n, newest, 4)
        write_changes(change(n), f"{out_dir}/log", n, newest, 4)
    assert {r.k: r.v for r in newest(read_changes(spark, f"{out_dir}/log")).collect()} == {0: 9, 1: 7, 2: 8, 7: 9}
    assert read_changes(spark, f"{out_dir}/log").select("batch_id").distinct().count() == 3


def test_clean_replay_in_any_order_of_arrival(spark, data_root, out_dir):
    messages = spark.read.parquet(f"{data_root}/odd/topic_messages.parquet").where("topic = 'ledger.postings'")
    # The busiest keys and payloads are made equal, so that retries run over the blocks' ends.
    messages = messages.withColumn("payload", F.when(F.col("offset") % 7 < 4, "again").otherwise(F.col("payload"))).withColumn("msg_key", F.lit(None).cast("string"))
    feed = _feed(messages, F.xxhash64("partition", "offset"), f"{out_dir}/feed", 4, last=2)
    table, log, ckpt = f"{out_dir}/table", f"{out_dir}/log", f"{out_dir}/ckpt"
    query = retries.start_clean_replay(parquet_stream(spark, feed, messages.schema, 1), "ledger.postings", table, log, ckpt, block_offsets=5)
    query.processAllAvailable()
    query.stop()
    _feed(messages, F.xxhash64("partition", "offset"), feed, 4, first=3)
    clean = retries.run_clean_replay(parquet_stream(spark, feed, messages.schema, 1), "ledger.postings", table, log, ckpt, block_offsets=5)
    kept, last = set(), {}
    for r in messages.orderBy("partition", "offset").collect():
        if last.get(r.partition) != (r.msg_key, r.payload):
            kept.add((r.partition, r.offset))
        last[r.partition] = r.msg_key, r.payload
    rows = clean.select("partition", "offset").collect()
    assert len(rows) == len(kept) < messages.count() and {tuple(r) for r in rows} == kept
    assert retries.read_clean_replay(spark, f"{out_dir}/none").count() == 0
