"""Streaming jobs over tables of a data folder, each run until it has caught up.

Every job keeps its checkpoint and output under one run folder; passing the
same ``out_dir`` and ``run_name`` again resumes from the checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import landing as ld
from tidemark.operators import topics
from tidemark.session import shared_root
from tidemark.sources.tables import read_table, write_table
from tidemark.streaming import arrivals, replay, retries, snapshots, state_table
from tidemark.streaming.common import parquet_stream

DEFAULT_TOPIC = "ledger.postings"


def _folder(spark: SparkSession, job: str, out_dir: str | None, run_name: str | None) -> str:
    base = out_dir.rstrip("/") if out_dir else f"{shared_root(spark)}/tidemark-runs"
    return f"{base}/{job}/{run_name or uuid.uuid4().hex}"


def _stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return parquet_stream(spark, path, spark.read.parquet(path).schema, max_files_per_trigger)


def metric_snapshots(
    spark: SparkSession,
    data_dir: str,
    every=snapshots.DEFAULT_EVERY,
    out_dir: str | None = None,
    run_name: str | None = None,
) -> DataFrame:
    """Last value of every series per interval, over ``metric_samples`` read as a stream."""
    folder = _folder(spark, "metric-snapshots", out_dir, run_name)
    samples = _stream(spark, data_dir, "metric_samples")
    return snapshots.run_snapshots(samples, f"{folder}/snapshots", f"{folder}/log", f"{folder}/checkpoint", every)


def topic_replay(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, out_dir: str | None = None, run_name: str | None = None
) -> DataFrame:
    """Every message of one topic, replayed from ``topic_messages`` read as a stream."""
    folder = _folder(spark, "topic-replay", out_dir, run_name)
    messages = _stream(spark, data_dir, "topic_messages")
    return replay.run_replay(messages, topic, f"{folder}/table", f"{folder}/checkpoint")


def _clean_replay(spark: SparkSession, data_dir: str, topic: str, folder: str) -> DataFrame:
    return retries.run_clean_replay(_stream(spark, data_dir, "topic_messages"), topic, f"{folder}/table", f"{folder}/log", f"{folder}/checkpoint")


def replay_without_retries(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, out_dir: str | None = None, run_name: str | None = None
) -> DataFrame:
    """Every message of one topic but the copies that producer retries left, from ``topic_messages`` read as a stream."""
    return _clean_replay(spark, data_dir, topic, _folder(spark, "clean-replay", out_dir, run_name))


def posting_totals(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC, out_dir: str | None = None, run_name: str | None = None
) -> DataFrame:
    """Daily totals per account and currency of a topic's postings, retries left out.

    Messages that are no postings go to a quarantine. A resumed run takes in the
    new messages and brings both tables up to date.
    """
    folder = _folder(spark, "posting-totals", out_dir, run_name)
    read = topics.postings(_clean_replay(spark, data_dir, topic, folder))
    read.where("not readable").select(*replay.MESSAGE_COLUMNS).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return write_table(topics.daily_totals(read.where("readable")), f"{folder}/totals")


def busiest_message_keys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The message keys that carry most of each topic's traffic."""
    return topics.busiest_keys(read_table(spark, data_dir, "topic_messages"), k)


def topic_state_table(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_name: str | None = None) -> DataFrame:
    """The current value of every key of the compacted topics in ``topic_messages``, read as a stream."""
    folder = _folder(spark, "topic-state", out_dir, run_name)
    return state_table.run_state_table(_stream(spark, data_dir, "topic_messages"), f"{folder}/changes", f"{folder}/checkpoint")


def landing_arrival_stream(
    spark: SparkSession, data_dir: str, as_of: str | None = None, out_dir: str | None = None, run_name: str | None = None
) -> DataFrame:
    """Batch completeness of every zone and business date, kept current from the listing read as a stream.

    Without ``as_of`` the check date is the listing's own date, read once
    from the table before the stream starts.
    """
    folder = _folder(spark, "landing-arrivals", out_dir, run_name)
    files = read_table(spark, data_dir, "landing_files")
    cutoff = as_of if as_of is not None else ld.read_listing_date(files)
    return arrivals.run_arrivals(
        _stream(spark, data_dir, "landing_files"),
        read_table(spark, data_dir, "landing_zones"),
        read_table(spark, data_dir, "naming_rules"),
        cutoff,
        f"{folder}/log",
        f"{folder}/state",
        f"{folder}/checkpoint",
    )
