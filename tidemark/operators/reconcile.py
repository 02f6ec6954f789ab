"""Reconciling a data table with a target: shared columns, value filter, type inference."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_TARGET_COLUMNS = ("record_id", "acct_id", "branch", "value", "currency", "closing_date")

INT_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
BOOL_TEXT = r"\A(?i)(true|false)\z"
DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def common_columns(df: DataFrame, target_columns) -> DataFrame:
    """``df`` projected to the columns the target also has, in ``df``'s order (names match exactly)."""
    wanted = set(target_columns)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c in wanted])


def value_filter(df: DataFrame, column: str = "value", above: float = 10) -> DataFrame:
    """Rows whose ``column`` exceeds ``above`` when the column is present (NaN passes, null fails)."""
    if column not in df.columns:
        return df
    return df.filter(F.col(f"`{column}`") > F.lit(above))


def project_rec_type(df: DataFrame, catalog: DataFrame, rec_type: int, dataset: str) -> DataFrame:
    """``df`` projected to the columns that ``dataset``'s catalog lines tag with ``rec_type``, in ``df``'s order.

    Only the tagged column names (one sheet's worth) are read on the driver.
    """
    tagged = {
        r["column_name"]
        for r in catalog.filter((F.col("dataset") == dataset) & (F.col("rec_type") == rec_type)).select("column_name").distinct().collect()
    }
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c in tagged])


def record_type_columns(df: DataFrame, tags: Mapping[str, int]) -> dict[int, DataFrame]:
    """One dataset per record type in ``tags`` (column to type): all rows, and the columns tagged with the type."""
    return {
        rec_type: df.select(*[F.col(f"`{c}`") for c in df.columns if tags.get(c) == rec_type]) for rec_type in sorted(set(tags.values()))
    }


def _text_flags(c: Column) -> list[Column]:
    considered = c.isNotNull() & (c != "")
    is_int = c.rlike(INT_TEXT)

    def all_of(cond: Column) -> Column:
        return F.coalesce(F.bool_and(F.when(considered, cond)), F.lit(True))

    return [
        F.count_if(considered),
        all_of(is_int & c.try_cast("int").isNotNull()),
        all_of(is_int & c.try_cast("bigint").isNotNull()),
        all_of(is_int),
        all_of(c.rlike(DECIMAL_TEXT)),
        all_of(c.rlike(BOOL_TEXT)),
        all_of(c.rlike(DATE_TEXT) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()),
    ]


def infer_column_types(df: DataFrame) -> DataFrame:
    """A type for every column of ``df`` from its values, in one pass over the table.

    Columns stored as numbers (or any non-text type) report their own type.
    For text, only non-null, non-empty values count: all integers give 'int'
    (or 'bigint' beyond 32 bits; beyond 64 bits the digits stay
    text), then 'double', 'boolean', 'date', else
    'string'. Surrounding white space makes a value text.
    """
    aggs, rows = [], []
    for i, field in enumerate(df.schema.fields):
        if isinstance(field.dataType, T.StringType):
            flags = _text_flags(F.col(f"`{field.name}`"))
            for j, flag in enumerate(flags):
                aggs.append(flag.alias(f"_{i}_{j}"))
            n, f32, f64, fint, fdec, fbool, fdate = [F.col(f"_{i}_{j}") for j in range(7)]
            kind = (
                F.when(n == 0, "string")
                .when(fint & f32, "int")
                .when(fint & f64, "bigint")
                .when(fint, "string")
                .when(fdec, "double")
                .when(fbool, "boolean")
                .when(fdate, "date")
                .otherwise("string")
            )
        else:
            kind = F.lit(field.dataType.simpleString())
        rows.append(F.struct(F.lit(i + 1).alias("position"), F.lit(field.name).alias("column_name"), kind.alias("data_type")))
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("_n")]
    summary = df.agg(*aggs)
    return summary.select(F.explode(F.array(*rows)).alias("_r")).select("_r.position", "_r.column_name", "_r.data_type")
