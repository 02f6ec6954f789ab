"""Column expressions shared by the operators (all built-in Spark functions)."""

from tidemark.functions.text import (
    UNICODE_SPACE,
    anchored,
    has_field_text,
    json_string,
    strip_space,
    type_label,
    uuid_from,
)
from tidemark.functions.time import as_utc, utc_text

__all__ = [
    "UNICODE_SPACE",
    "anchored",
    "as_utc",
    "has_field_text",
    "json_string",
    "strip_space",
    "type_label",
    "utc_text",
    "uuid_from",
]
