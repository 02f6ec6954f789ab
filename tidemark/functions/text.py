"""Text expressions: white-space stripping, type labels, anchored regexes, ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping sheet cells: ASCII space and
# controls \t \n \v \f \r, the separators U+001C..U+001F, NEL, no-break space,
# Ogham space, the U+2000..U+200A spaces, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.  Written as
# a Java regex character class body.
UNICODE_SPACE = (
    r"\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

UNKNOWN_TYPE = "UNKNOWN (empty field)"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware); inner text is kept."""
    return F.regexp_replace(c, rf"^[{UNICODE_SPACE}]+|[{UNICODE_SPACE}]+$", "")


def type_label(data_type: Column) -> Column:
    """Declared type as a label: stripped and upper-cased, or the unknown label when empty."""
    return F.coalesce(F.nullif(F.upper(strip_space(data_type)), F.lit("")), F.lit(UNKNOWN_TYPE))


def has_field_text(join_condition: Column) -> Column:
    """True when a join condition holds a character other than white space and commas."""
    return F.coalesce(join_condition.rlike(rf"[^,{UNICODE_SPACE}]"), F.lit(False))


def anchored(pattern: Column) -> Column:
    """Wrap a Java regex so it must match the whole text, with no trailing line break."""
    return F.concat(F.lit(r"\A(?:"), pattern, F.lit(r")\z"))


def json_string(c: Column) -> Column:
    """The JSON string literal of a text column, quotes and escapes included."""
    arr = F.to_json(F.array(c))
    return F.substring(arr, F.lit(2), F.length(arr) - 2)


def uuid_from(*parts: Column) -> Column:
    """A UUID-shaped id derived from a SHA-256 of the parts: stable and well spread."""
    h = F.sha2(F.concat_ws("\u0001", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
