"""Rules over catalog rows: type labels, descriptions, mapping kinds, join conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import has_field_text, strip_space, type_label

DIRECT_MAPPING = "Direct Mapping"
NO_DESCRIPTION = "No description available"
COMPOSITE_PREFIX = "Composite key derived from "


def last_line_per_name(catalog: DataFrame) -> DataFrame:
    """One row per (namespace, dataset, column_name): the line with the highest ordinal."""
    others = [c for c in catalog.columns if c not in ("namespace", "dataset", "column_name")]
    picked = catalog.groupBy("namespace", "dataset", "column_name").agg(
        F.max_by(F.struct(*others), F.col("ordinal")).alias("_line")
    )
    return picked.select("namespace", "dataset", "column_name", *[F.col(f"_line.{c}").alias(c) for c in others]).select(
        *catalog.columns
    )


def type_labels(catalog: DataFrame) -> DataFrame:
    """Declared type of every catalog line as a label (stripped, upper-cased, or unknown)."""
    return catalog.select("namespace", "dataset", "ordinal", "column_name", type_label(F.col("data_type")).alias("type_label"))


def column_descriptions(catalog: DataFrame) -> DataFrame:
    """Description per (dataset, column); the last line of a repeated name decides.

    Null or empty text gives the default; white space alone is kept as it is.
    """
    last = last_line_per_name(catalog)
    return last.select(
        "namespace",
        "dataset",
        "column_name",
        F.coalesce(F.nullif(F.col("description"), F.lit("")), F.lit(NO_DESCRIPTION)).alias("description"),
    )


def mapping_kind(mapping) -> F.Column:
    """'direct' for exactly 'Direct Mapping', otherwise 'composite' (null included)."""
    return F.when(mapping.eqNullSafe(F.lit(DIRECT_MAPPING)), F.lit("direct")).otherwise(F.lit("composite"))


def mapping_kinds(catalog: DataFrame) -> DataFrame:
    """Kind and presence of a join condition for output and transposed lines, from their own rows."""
    rows = catalog.filter(F.col("tier").isin("output", "transposed"))
    return rows.select(
        "namespace",
        "dataset",
        "ordinal",
        "column_name",
        mapping_kind(F.col("mapping")).alias("kind"),
        has_field_text(F.col("join_condition")).alias("has_condition"),
    )


def join_condition_fields(lines: DataFrame) -> DataFrame:
    """Ordered source fields of every composite column, with its transformation text.

    ``lines`` holds one row per name (see ``last_line_per_name``).

    The condition is split on every comma; each part is stripped and empty
    parts are skipped, so positions count the kept fields. The text joins the
    unstripped parts with ', ' (so 'a, b' becomes 'a,  b'). Carries tier and
    rec_type of the line for the lineage builder.
    """
    composite = lines.filter(F.col("tier").isin("output", "transposed")).filter(
        (mapping_kind(F.col("mapping")) == "composite") & F.col("join_condition").isNotNull() & (F.col("join_condition") != "")
    )
    fields = F.filter(F.transform(F.split(F.col("join_condition"), ",", -1), lambda p: strip_space(p)), lambda p: p != "")
    exploded = composite.select(
        "namespace",
        "dataset",
        "tier",
        "rec_type",
        "column_name",
        F.concat(F.lit(COMPOSITE_PREFIX), F.replace(F.col("join_condition"), F.lit(","), F.lit(", "))).alias("description"),
        F.posexplode(fields).alias("pos", "field"),
    )
    return exploded.select(
        "namespace",
        "dataset",
        "tier",
        "rec_type",
        "column_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "field",
        "description",
    )
