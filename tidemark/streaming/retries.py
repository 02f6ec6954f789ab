"""Replaying a topic without the copies that producer retries left in it.

A message is a retry if its key and payload equal those of the message with
the next lower offset of its partition. Messages may arrive in any order, so
every micro-batch is added to a log, and the blocks of offsets that it touches
are cleaned again from the log. Only where two blocks meet is a message
compared when the table is read. A repeated micro-batch replaces its own folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.streaming.common import run_until_caught_up
from tidemark.streaming.replay import MESSAGE_COLUMNS

BLOCK_OFFSETS = 1 << 16
BLOCK = ["partition", "block"]
MESSAGES = "topic string, partition int, offset bigint, msg_key string, payload string, produced_at timestamp, block bigint, batch_id bigint"


def start_clean_replay(
    messages: DataFrame, topic: str, table_path: str, log_path: str, checkpoint_path: str, available_now: bool = True, block_offsets: int = BLOCK_OFFSETS
):
    """Start keeping the messages of ``topic`` (exact match) without retries under ``table_path``."""
    spark = messages.sparkSession
    rows = messages.where(F.col("topic") == topic).select(*MESSAGE_COLUMNS, F.floor(F.col("offset") / block_offsets).alias("block"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        placed = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).repartition(*BLOCK)
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("block", "batch_id").parquet(log_path)
        touched = batch.select(*BLOCK).distinct()
        blocks = [r.block for r in touched.select("block").distinct().collect()]
        if not blocks:
            return
        seen = spark.read.schema(MESSAGES).parquet(log_path).where(F.col("block").isin(blocks)).join(touched, BLOCK, "left_semi")
        order = Window.partitionBy(*BLOCK).orderBy("offset")
        before = F.lag(F.struct("msg_key", "payload")).over(order)
        kept = seen.dropDuplicates([*BLOCK, "offset"]).withColumn("before", before).where(~F.col("before").eqNullSafe(F.struct("msg_key", "payload")))
        kept.drop("before", "batch_id").write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_clean_replay(spark: SparkSession, table_path: str) -> DataFrame:
    """The topic's messages without retries: each block as last cleaned, and without first messages that repeat the block before."""
    try:
        written = spark.read.schema(MESSAGES).parquet(table_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MESSAGES).select(*MESSAGE_COLUMNS)
    newest = written.groupBy(*BLOCK).agg(F.max("batch_id").alias("batch_id"))
    current = written.join(newest, [*BLOCK, "batch_id"], "left_semi")
    # The last message of a block equals the last one kept of it, so the kept ones are enough to compare with.
    ends = current.groupBy(*BLOCK).agg(F.min("offset").alias("first"), F.max_by(F.struct("msg_key", "payload"), "offset").alias("last"))
    joints = ends.select(*BLOCK, "first", F.lag("last").over(Window.partitionBy("partition").orderBy("block")).alias("before"))
    repeated = (F.col("offset") == F.col("first")) & F.col("before").eqNullSafe(F.struct("msg_key", "payload"))
    return current.join(joints, BLOCK).where(~repeated).select(*MESSAGE_COLUMNS)


def run_clean_replay(messages: DataFrame, topic: str, table_path: str, log_path: str, checkpoint_path: str, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """Process every available message (resuming from the checkpoint) and return the replayed table."""
    run_until_caught_up(start_clean_replay(messages, topic, table_path, log_path, checkpoint_path, block_offsets=block_offsets))
    return read_clean_replay(messages.sparkSession, table_path)
