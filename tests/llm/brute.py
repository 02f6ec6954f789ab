"""Plain Python versions of what the text operators measure, for comparison on small inputs."""

from __future__ import annotations

import re

LOWER = {c: c + 32 for c in range(65, 91)}

# Rows that operators must survive: nulls, blanks, repeats, very long words and texts. All made up for the tests.
ODD_TEXTS = [
    None, "", "   ", "\n\n", "a", "A b\tC\x0bd", "same text here for all", "same text here for all", "x" * 50_000,
    "one two three " * 4000, "é è ünïcode 𝒳𝒳 <|im_end|> \\ $1", "|| && ** ## !!", "line\nline\nline\n \nother",
]


def spaced(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def alphanumeric(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))


def documents(spark, texts):
    """A table of ``texts`` with extra columns whose names the operators also use."""
    rows = [(i, text, "en", None if i % 3 else "web", 7, "row", i % 2) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, row string, size int")
