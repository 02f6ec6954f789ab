"""Metric snapshots: the last value of every series per interval, over samples read as a stream.

Samples may arrive at any time after they were taken. Each micro-batch is
added to a log of samples by day, and only the windows it touches are computed
again, from the log of their days. Their new state goes to the batch's own
folder of the changelog table; the snapshot table is the newest state of each
window, and old batches are folded into a base table. All writes replace their
folder, so a repeated batch leaves one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from tidemark.operators.metrics import LABELS, seconds, series_key
from tidemark.streaming.common import FOLD_EVERY, read_changes, run_until_caught_up, write_changes

DEFAULT_EVERY = 60
SNAPSHOT_COLUMNS = ["window_start", "window_end", *LABELS, "value", "n_samples"]


def snapshots_of(samples: DataFrame, every=DEFAULT_EVERY) -> DataFrame:
    """Per (epoch-aligned window, series): the value at the newest ts, and the number of distinct samples."""
    distinct = samples.where(F.col("value").isNotNull()).select(*LABELS, "ts", "value").distinct()
    window = F.window("ts", f"{seconds(every)} seconds").alias("w")
    return distinct.groupBy(window, *LABELS).agg(
        F.max(F.struct("ts", "value"))["value"].alias("value"), F.count(F.lit(1)).alias("n_samples")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *LABELS, "value", "n_samples")


def start_snapshots(samples: DataFrame, table_path: str, log_path: str, checkpoint_path: str, every=DEFAULT_EVERY, available_now: bool = True, fold_every: int = FOLD_EVERY):
    """Start keeping the changelog table under ``table_path`` current."""
    spark, span = samples.sparkSession, seconds(every)
    keyed = lambda df: df.withColumns({"_series": series_key(), "_window": F.floor(F.unix_micros("ts") / (span * 1_000_000))})
    log_schema = StructType(list(samples.schema.fields)).add("day", IntegerType()).add("batch_id", LongType())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumns({"day": F.date_format("ts", "yyyyMMdd").cast("int"), "batch_id": F.lit(batch_id).cast("long")})
        dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(log_path)
        # A window may reach over midnight, so the days of its ends are read as well.
        edges = batch.select(F.explode(F.array(F.col("ts") - F.expr(f"INTERVAL {span} SECONDS"), "ts", F.col("ts") + F.expr(f"INTERVAL {span} SECONDS"))).alias("ts"))
        days = [r.day for r in edges.select(F.date_format("ts", "yyyyMMdd").cast("int").alias("day")).distinct().collect()]
        log = spark.read.schema(log_schema).parquet(log_path).where(F.col("day").isin(days))
        touched = keyed(batch).select("_series", "_window").distinct()
        seen = keyed(log).join(touched, ["_series", "_window"], "left_semi")
        write_changes(snapshots_of(seen, every), table_path, batch_id, newest_snapshots, fold_every)

    writer = samples.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def newest_snapshots(log: DataFrame) -> DataFrame:
    """The newest state of each (window, series) of a changelog."""
    key = ["window_start", "window_end", *LABELS]
    latest = log.groupBy(*key).agg(F.max_by(F.struct("value", "n_samples"), "batch_id").alias("_v"))
    return latest.select(*key, F.col("_v.value").alias("value"), F.col("_v.n_samples").alias("n_samples"))


def read_snapshots(spark: SparkSession, table_path: str) -> DataFrame:
    """The snapshot table: the newest state of each (window, series)."""
    return newest_snapshots(read_changes(spark, table_path))


def run_snapshots(samples: DataFrame, table_path: str, log_path: str, checkpoint_path: str, every=DEFAULT_EVERY) -> DataFrame:
    """Process every available sample (resuming from the checkpoint) and return the snapshot table."""
    run_until_caught_up(start_snapshots(samples, table_path, log_path, checkpoint_path, every))
    return read_snapshots(samples.sparkSession, table_path)
