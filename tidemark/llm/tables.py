"""Intermediate tables of the text jobs, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import run_folder
from tidemark.sources.tables import write_table


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return the table read back.

    Later steps then read the written rows after an executor is lost, and the
    optimizer knows the table's real size when it picks a join.
    """
    return write_table(df, run_folder(df.sparkSession, name))


def spare_prefix(df: DataFrame) -> str:
    """A prefix that no column of ``df`` starts with, for columns that an operator adds and drops again."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return prefix
