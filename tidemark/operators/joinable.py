"""Columns of different tables that hold the same values, to check declared join fields and to find undeclared ones."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
# Texts of more bytes than this are exchanged and compared as 128-bit digests.
LONGEST_TEXT = 32


def _values(name: str, table: DataFrame) -> DataFrame:
    """``number, text, column``: every value of the table's text and whole-number columns, in one scan."""
    cells = []
    for field in table.schema.fields:
        c, place = F.col(f"`{field.name}`"), F.struct(F.lit(name).alias("table"), F.lit(field.name).alias("name")).alias("column")
        if isinstance(field.dataType, T.StringType):
            text = F.when(F.octet_length(c) > LONGEST_TEXT, F.concat(F.lit("digest "), F.md5(c))).otherwise(c)
            cells.append(F.struct(F.lit(None).cast("long").alias("number"), text.alias("text"), place))
        elif isinstance(field.dataType, NUMBERS):
            cells.append(F.struct(c.cast("long").alias("number"), F.lit(None).cast("string").alias("text"), place))
    if not cells:
        return table.sparkSession.createDataFrame([], "number long, text string, column struct<table: string, name: string>")
    return table.select(F.explode(F.array(*cells)).alias("v")).select("v.*").where("number is not null or text is not null")


def joinable_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per ordered pair of columns from two tables that share a value: how many values, how many shared, and their share.

    Every value is reduced to the set of columns that hold it, then equal sets
    are counted. Pairs are only made from the distinct sets, so the work is
    one exchange of distinct values, however many columns there are.
    """
    values = reduce(DataFrame.unionByName, [_values(name, table) for name, table in tables.items()])
    holders = values.groupBy("number", "text").agg(F.array_sort(F.collect_set("column")).alias("columns"))
    sets = holders.groupBy("columns").agg(F.count("*").alias("n"))
    one = sets.select("columns", "n", F.explode("columns").alias("a"))
    sizes = one.groupBy("a").agg(F.sum("n").alias("n_values"))
    pairs = one.select("a", "n", F.explode("columns").alias("b")).where("a.table <> b.table").groupBy("a", "b").agg(F.sum("n").alias("n_shared"))
    return pairs.join(sizes, "a").select(
        F.col("a.table").alias("table_name"), F.col("a.name").alias("column_name"), F.col("b.table").alias("other_table"),
        F.col("b.name").alias("other_column"), "n_values", "n_shared", (F.col("n_shared") / F.col("n_values")).alias("share"),
    )
