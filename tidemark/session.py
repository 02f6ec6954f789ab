"""Session helpers: building a local session and locating shared job folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "tidemark", cores: str = "*", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI).

    On a cluster, use the cluster's session instead; the jobs read the shared
    checkpoint folder from ``spark.checkpoint.dir``.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    The jobs never fall back to a machine-local folder: on a cluster that
    would lose data when an executor goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Where one run of ``job`` writes: ``<out_dir>/<job>``, whose tables each run replaces, or a fresh shared folder."""
    if out_dir:
        return f"{out_dir.rstrip('/')}/{job}"
    return f"{shared_root(spark)}/tidemark-runs/{job}/{uuid.uuid4().hex}"
