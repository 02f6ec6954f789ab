"""Batch completeness kept current as files arrive in the landing listing.

Each micro-batch of listing rows is matched against the zones and naming
rules (both small and static) and written to a log, divided by a hash of zone
and business date. Only the (zone, business date) batches the micro-batch touches are
recomputed, from the parts of the log that hold them, and their new state is
written to a state changelog folder for the micro-batch (old ones are folded
into a base table). Every write replaces its own folder, so a retried micro-batch leaves one copy. Objects
listed again are counted once because the recompute takes distinct object
keys; the state table is the newest entry of each batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import landing as ld
from tidemark.streaming.common import FOLD_EVERY, read_changes, run_until_caught_up, write_changes

LOG_PARTS = 256
LOG_SCHEMA = (
    "zone string, object_key string, name string, last_modified timestamp, expected_count int, rule string, priority int, "
    "file_date string, part int, batch_id long"
)
STATE_COLUMNS = ["zone", "file_date", "n_files", "expected_count", "n_rules", "accepted"]


def start_arrivals(
    listing_stream: DataFrame,
    zones: DataFrame,
    rules: DataFrame,
    as_of: str,
    log_path: str,
    state_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    fold_every: int = FOLD_EVERY,
):
    spark = listing_stream.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        checked = ld.check_files(ld.landing_listing(batch, zones), rules).where(F.col("rule").isNotNull())
        part = F.pmod(F.hash("zone", "file_date"), F.lit(LOG_PARTS))
        placed = checked.withColumns({"part": part, "batch_id": F.lit(batch_id).cast("long")})
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part", "batch_id").parquet(log_path)
        touched = placed.select("zone", "file_date", "part").distinct()
        parts = [r.part for r in touched.select("part").distinct().collect()]
        seen = (
            spark.read.schema(LOG_SCHEMA).parquet(log_path).where(F.col("part").isin(parts))
            .join(touched, ["zone", "file_date"], "left_semi")
            .drop("part", "batch_id")
            .dropDuplicates(["zone", "object_key"])
        )
        state = ld.complete_batches(ld.batches(seen, F.lit(as_of)))
        write_changes(state.select(STATE_COLUMNS), state_path, batch_id, newest_state, fold_every)

    writer = listing_stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


STATE_SCHEMA = "zone string, file_date string, n_files bigint, expected_count int, n_rules bigint, accepted boolean"


def newest_state(log: DataFrame) -> DataFrame:
    """The newest entry of each batch of files in a changelog."""
    newest = log.groupBy("zone", "file_date").agg(
        F.max_by(F.struct("n_files", "expected_count", "n_rules", "accepted"), "batch_id").alias("_s")
    )
    return newest.select("zone", "file_date", *[F.col(f"_s.{c}").alias(c) for c in STATE_COLUMNS[2:]])


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The current state table: the newest entry of each batch (empty before any state is written)."""
    try:
        return newest_state(read_changes(spark, state_path, STATE_SCHEMA))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STATE_SCHEMA)


def run_arrivals(listing_stream, zones, rules, as_of, log_path, state_path, checkpoint_path) -> DataFrame:
    run_until_caught_up(start_arrivals(listing_stream, zones, rules, as_of, log_path, state_path, checkpoint_path))
    return read_state(listing_stream.sparkSession, state_path)
