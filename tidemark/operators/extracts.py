"""The raw account extract as a typed table, and its columns' quality per record type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import strip_space

NO_VALUE = ("", "n/a")


def _cell(c: Column) -> Column:
    """A cell without outer white space; null when it is empty or says that there is no value."""
    text = strip_space(c)
    return F.when(F.lower(text).isin(*NO_VALUE), None).otherwise(text)


def read_date(c: Column) -> Column:
    """A calendar day written ``yyyy-MM-dd`` or ``dd/MM/yyyy``; null for anything else."""
    iso = F.when(c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))
    return F.coalesce(iso, F.when(c.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(c, "dd/MM/yyyy")))


def read_number(c: Column) -> Column:
    """A number written as digits with an optional sign and decimals; null for anything else."""
    return F.when(c.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), c.cast("double"))


def typed_accounts(records: DataFrame) -> DataFrame:
    """Every distinct record with ``opened_date``, ``rate_number`` and whether both could be read (``readable``)."""
    opened, rate = _cell(F.col("opened")), _cell(F.col("rate"))
    day, number = read_date(opened), read_number(rate)
    readable = (opened.isNull() | day.isNotNull()) & (rate.isNull() | number.isNotNull())
    return records.distinct().withColumns({"opened_date": day, "rate_number": number, "readable": readable})


def quality_profile(records: DataFrame, group: str = "rec_type") -> DataFrame:
    """Per ``group`` and column: rows, nulls, blanks, distinct values, and the least and greatest number.

    Equal values of a column are counted first, so a value that fills a
    whole column is not one task's work, and distinct counts are exact.
    """
    cells = []
    for field in records.schema.fields:
        if field.name == group:
            continue
        c = F.col(f"`{field.name}`")
        is_number = isinstance(field.dataType, T.NumericType)
        # Adding zero makes one value of both zeros.
        cells.append(F.struct(
            F.lit(field.name).alias("column_name"), (c + F.lit(0) if is_number else c).cast("string").alias("value"),
            (c.cast("double") if is_number else F.lit(None).cast("double")).alias("number"),
        ))
    values = records.select(group, F.explode(F.array(*cells)).alias("v")).groupBy(group, "v.column_name", "v.value").agg(
        F.count("*").alias("n"), F.first("v.number").alias("number")
    )
    blank = F.col("number").isNull() & (strip_space(F.col("value")) == "")
    number = F.when(~F.isnan("number"), F.col("number"))
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return values.groupBy(group, "column_name").agg(
        F.sum("n").alias("n_rows"), count(F.col("value").isNull()).alias("n_null"), count(blank).alias("n_blank"),
        F.count("value").alias("n_distinct"), F.min(number).alias("least"), F.max(number).alias("greatest"),
    )
