"""Replaying a message-broker topic from its earliest retained offset into a table.

The file sink records committed files in its own log and the checkpoint
records source progress, so a stopped job resumes where it left off and no
message is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming.common import run_until_caught_up

MESSAGE_COLUMNS = ["topic", "partition", "offset", "msg_key", "payload", "produced_at"]


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """A topic read from the earliest offset of every partition (needs the Kafka connector on the classpath)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("produced_at"),
    )


def topic_replay(messages: DataFrame, topic: str, table_path: str, checkpoint_path: str, available_now: bool = True):
    """Start appending every message of ``topic`` (exact match) to a Parquet table."""
    rows = messages.filter(F.col("topic") == topic).select(*MESSAGE_COLUMNS)
    writer = rows.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_replay(messages: DataFrame, topic: str, table_path: str, checkpoint_path: str) -> DataFrame:
    run_until_caught_up(topic_replay(messages, topic, table_path, checkpoint_path))
    return messages.sparkSession.read.parquet(table_path)
