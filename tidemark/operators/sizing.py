"""Joins and ranks of tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANK_BUCKET = 4096


def large(df: DataFrame) -> DataFrame:
    """``df`` as one side of a join that shuffles both sides, for tables that grow with the input.

    Spark guesses a table's size from its compressed files. Catalogs and the
    like repeat themselves and compress so well that it would take large ones
    for small, and collect them on the driver to copy them to every executor.
    """
    return df.hint("merge")


def bucketed_position(df: DataFrame, keys: list[str], order: str, bucket_width: int = RANK_BUCKET) -> DataFrame:
    """Add ``position``: the 1-based rank of ``order`` within ``keys``, for an integer ``order`` unique per key.

    A plain window would sort each key's rows in one task. Here rows are cut
    into buckets of ``bucket_width`` consecutive ``order`` values: per-bucket
    counts give each bucket's offset (a window over the few buckets of a key),
    and a row number within each bucket adds the local rank. So no task holds
    more than one bucket of a key, however large the key is.
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_width)).alias("_bucket")
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*keys, "_bucket").orderBy(order)
    ranked = with_bucket.withColumn("_local", F.row_number().over(local))
    return (
        ranked.join(large(offsets), [*keys, "_bucket"])
        .withColumn("position", (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_bucket", "_offset", "_local")
    )
