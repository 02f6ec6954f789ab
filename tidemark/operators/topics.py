"""What a topic's messages carry: postings and their totals, and the keys with most traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import utc_text


def postings(messages: DataFrame) -> DataFrame:
    """``messages`` with ``acct``, ``ccy`` and ``amount`` from the payload, and ``readable``: all three are there and of the right kind."""
    body = F.try_parse_json("payload")
    read = messages.select("*", body.alias("_body"))
    part = {c: F.try_variant_get("_body", f"$.{c}", "variant") for c in ("acct", "ccy", "amount")}
    text = lambda c: F.schema_of_variant(part[c]) == "STRING"
    number = F.schema_of_variant(part["amount"]).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$")
    return read.select(
        "*", F.try_variant_get("_body", "$.acct", "string").alias("acct"), F.try_variant_get("_body", "$.ccy", "string").alias("ccy"),
        F.try_variant_get("_body", "$.amount", "double").alias("amount"), F.coalesce(text("acct") & text("ccy") & number, F.lit(False)).alias("readable"),
    ).drop("_body")


def daily_totals(readable: DataFrame) -> DataFrame:
    """Number and sum of postings per UTC day, account and currency."""
    day = F.to_date(utc_text(F.col("produced_at"), "yyyy-MM-dd"))
    return readable.groupBy(day.alias("day"), "acct", "ccy").agg(F.count("*").alias("n_postings"), F.sum("amount").alias("amount"))


def busiest_keys(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys of every topic with most messages, and their share of all the topic's messages.

    Messages are counted per key before anything is ranked, and every task
    passes on only its own ``k`` best keys of a topic.
    """
    counts = messages.groupBy("topic", "msg_key").agg(F.count("*").alias("n_messages"))
    totals = counts.groupBy("topic").agg(F.sum("n_messages").alias("total"))
    order = Window.partitionBy("topic").orderBy(F.desc("n_messages"), "msg_key")
    best = counts.where("msg_key is not null").withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return best.join(totals, "topic").select("topic", "position", "msg_key", "n_messages", (F.col("n_messages") / F.col("total")).alias("share"))
