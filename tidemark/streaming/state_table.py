"""The current value of every key of compacted topics, kept in a table as messages arrive.

Each micro-batch is reduced to its newest message per key and written to the
batch's own folder, so a repeated batch leaves one copy; old batches are folded
into a base table. The state of a key is the message with the highest offset
over all batches; a null payload deletes the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming.common import FOLD_EVERY, read_changes, run_until_caught_up, write_changes

KEY = ["topic", "partition", "msg_key"]


def newest_per_key(messages: DataFrame) -> DataFrame:
    newest = messages.groupBy(*KEY).agg(F.max_by(F.struct("offset", "payload", "produced_at"), "offset").alias("_m"))
    return newest.select(*KEY, "_m.*")


def start_state_table(messages: DataFrame, changes_path: str, checkpoint_path: str, available_now: bool = True, fold_every: int = FOLD_EVERY):
    """Start writing the changes of all topics whose name ends in ``.state``; messages without a key are left out."""
    changes = messages.where(F.col("topic").endswith(".state") & F.col("msg_key").isNotNull())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_changes(newest_per_key(batch), changes_path, batch_id, newest_per_key, fold_every)

    writer = changes.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_state_table(spark: SparkSession, changes_path: str) -> DataFrame:
    return newest_per_key(read_changes(spark, changes_path)).where(F.col("payload").isNotNull())


def run_state_table(messages: DataFrame, changes_path: str, checkpoint_path: str) -> DataFrame:
    """Apply every available message (resuming from the checkpoint) and return the state table."""
    run_until_caught_up(start_state_table(messages, changes_path, checkpoint_path))
    return read_state_table(messages.sparkSession, changes_path)
