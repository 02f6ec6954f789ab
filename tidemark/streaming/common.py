"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# So many micro-batches of a changelog are folded into one base table at a time.
FOLD_EVERY = 64


def stream_glob(path: str) -> str:
    """A glob equal to ``path``: the file stream source accepts a single file only through a glob."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files under ``path`` (a folder or one file) as a stream, oldest file first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _last_fold(spark: SparkSession, path: str) -> int | None:
    try:
        return spark.read.schema("upto long").option("recursiveFileLookup", True).parquet(f"{path}-folds").agg(F.max("upto")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_changes(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The changelog under ``path``: the newest base table and the micro-batches after it, told apart by ``batch_id``.

    However long a stream has run, at most ``FOLD_EVERY`` micro-batches are read beside the base.
    """
    reader = spark.read.schema(f"{schema}, batch_id long") if schema else spark.read
    changes, upto = reader.parquet(path), _last_fold(spark, path)
    if upto is None:
        return changes
    base = spark.read.schema(changes.drop("batch_id").schema).parquet(f"{path}-base/upto={upto}")
    return changes.where(F.col("batch_id") > upto).unionByName(base.withColumn("batch_id", F.lit(upto)))


def write_changes(changes: DataFrame, path: str, batch_id: int, newest: Callable[[DataFrame], DataFrame], every: int = FOLD_EVERY) -> None:
    """Add a micro-batch to the changelog under ``path``; every ``every`` of them are folded into a new base.

    ``newest`` reduces a changelog to its current entries, with the columns of
    ``changes``. A base counts only once its one-row note under
    ``<path>-folds`` is written, so a stop in between leaves the old base in
    force, and the repeated micro-batch writes the new one again. Folded
    micro-batches and old bases are no longer read; they may be deleted, but
    for the newest micro-batch, which tells the columns.
    """
    spark = changes.sparkSession
    changes.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    last = _last_fold(spark, path)
    if batch_id - (-1 if last is None else last) >= every:
        newest(read_changes(spark, path)).select(changes.columns).write.mode("overwrite").parquet(f"{path}-base/upto={batch_id}")
        spark.range(batch_id, batch_id + 1, 1, 1).toDF("upto").write.mode("overwrite").parquet(f"{path}-folds/{batch_id}")
