"""Secrets in texts: known forms, and strings that pass a battery of randomness tests.

Known forms are found by pattern. Every other long run of key characters is
tested: its encoding is the smallest alphabet that holds it, and three tests
ask whether it could be random in that alphabet: a chi-squared test of
uniformity, a runs test and a lag-one serial correlation. A run is cleared
when randomness is rejected. The rejections of a text are controlled together
by the Benjamini-Hochberg procedure, weighted by length because longer runs
give more evidence; so few real keys are cleared. What is not cleared is
reported as ``random``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import spare_prefix

# Known forms in the order in which equal starts are listed.
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
ASSIGNED_CHARACTERS = 12
KINDS = ("assign", "access", "hex", "random")

# Runs to test, and the alphabets of the encodings they may use.
RUN = r"[A-Za-z0-9+/_-]{20,}"
LOWER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
BASE16 = "0123456789abcdef"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE36 = LOWER + DIGITS
BASE62 = LOWER.upper() + LOWER + DIGITS
BASE64 = BASE62 + "+/"
# Hexadecimal digits in either case; dashes, as in a UUID, carry nothing.
HEX_RUN = "^[0-9A-Fa-f-]+$"
# The other encodings, smallest alphabet first.
ENCODINGS = {
    "^[A-Z2-7]+$": BASE32, "^[a-z2-7]+$": BASE32.lower(), "^[a-z0-9]+$": BASE36, "^[A-Z0-9]+$": BASE36.upper(), "^[A-Za-z0-9]+$": BASE62,
}

# The share of random strings allowed among the runs that are cleared.
FALSE_CLEARANCE = 0.01

SPANS = "array<struct<start: int, kind: int, end: int>>"


def _matches(text: Column, pattern: str, kind: int, value_characters: int = 0) -> Column:
    """Non-overlapping matches as ``struct(start, kind, end)`` in characters, end exclusive.

    Splitting at the pattern gives the text between matches, so a match starts
    where all earlier pieces and matches end. Matches whose first group is
    shorter than ``value_characters`` are dropped after matching.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) if value_characters else found
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("match"), values.alias("value"))
    walked = F.aggregate(
        F.filter(steps, lambda s: s["match"].isNotNull()),
        F.struct(F.lit(0).alias("upto"), F.array().cast(SPANS).alias("spans")),
        lambda a, s: F.struct(
            (a["upto"] + F.length(s["before"]) + F.length(s["match"])).alias("upto"),
            F.when(
                F.length(s["value"]) >= value_characters,
                F.concat(a["spans"], F.array(F.struct(
                    (a["upto"] + F.length(s["before"])).alias("start"), F.lit(kind).alias("kind"),
                    (a["upto"] + F.length(s["before"]) + F.length(s["match"])).alias("end"),
                ))),
            ).otherwise(a["spans"]).alias("spans"),
        ),
    )["spans"]
    return F.when(text.rlike(pattern), walked).otherwise(F.array().cast(SPANS))


def _upper_tail(z: Column) -> Column:
    """The normal distribution's upper tail, by a logistic approximation within 0.0002."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.070565992 * z * z * z)))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _total(items: Column, value) -> Column:
    return F.aggregate(items, F.lit(0.0), lambda s, x: s + value(x))


def randomness(run: Column) -> Column:
    """The probability, for a random string in the run's encoding, to look at least as regular as ``run``; 0 for plain words and numbers."""
    encoding = F.when(~run.rlike("[0-9]") | ~run.rlike("[A-Za-z]"), F.lit(None).cast("string")).when(run.rlike(HEX_RUN), F.lit(BASE16))
    for pattern, alphabet in ENCODINGS.items():
        encoding = encoding.when(run.rlike(pattern), F.lit(alphabet))
    encoding = encoding.otherwise(F.lit(BASE64))
    symbols = F.when(run.rlike(HEX_RUN), F.lower(F.translate(run, "-", ""))).otherwise(F.translate(run, "-_", "+/"))
    places = F.transform(F.split(symbols, ""), lambda c: F.position(c, encoding) - (F.length(encoding) + 1) / 2)
    measures = lambda p: F.struct(
        F.length(encoding).alias("size"),
        F.size(p).alias("n"),
        _total(F.array_distinct(p), lambda x: F.pow(F.size(F.filter(p, lambda y: y == x)), F.lit(2))).alias("repeats"),
        _total(p, lambda x: F.when(x > 0, 1.0).otherwise(0.0)).alias("above"),
        _total(p, lambda x: x * x).alias("squares"),
        F.zip_with(F.slice(p, 1, F.size(p) - 1), F.slice(p, 2, F.size(p) - 1), lambda a, b: a * b).alias("products"),
    )

    def tests(m: Column) -> Column:
        # Wilson-Hilferty: the cube root of a chi-squared value is close to normal.
        free, n = m["size"] - 1, m["n"]
        spread = 2 / (9 * free)
        chi = m["size"] * m["repeats"] / n - n
        uniform = _upper_tail((F.pow(chi / free, F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))
        # Runs of places in the same half of the alphabet: neighbours in different halves have a negative product.
        runs = 1 + _total(m["products"], lambda x: F.when(x < 0, 1.0).otherwise(0.0))
        expected = 1 + 2 * m["above"] * (n - m["above"]) / n
        variance = (expected - 1) * (expected - 2) / (n - 1)
        grouped = F.when(variance > 0, 2 * _upper_tail(F.abs(runs - expected) / F.sqrt(variance))).otherwise(0.0)
        serial = 2 * _upper_tail(F.abs(_total(m["products"], lambda x: x) / m["squares"]) * F.sqrt(n))
        # Fisher's method: minus twice the summed logarithms is chi-squared with six degrees of freedom.
        return _let(-F.ln(F.greatest(uniform * grouped * serial, F.lit(1e-300))), lambda half: F.exp(-half) * (1 + half + half * half / 2))

    return F.when(encoding.isNull(), 0.0).otherwise(_let(_let(places, measures), tests))


def _not_cleared(tested: Column, false_clearance: float) -> Column:
    """The runs that stay suspicious after the length-weighted Benjamini-Hochberg procedure over one text's runs."""
    mean = _total(tested, lambda t: t["length"]) / F.size(tested)
    weighed = F.sort_array(F.transform(tested, lambda t: F.struct((t["p"] * mean / t["length"]).alias("p"), t["span"].alias("span"))))
    limit = lambda w: F.array_max(F.transform(w, lambda t, i: F.when(t["p"] <= (i + 1) * false_clearance / F.size(w), t["p"]).otherwise(-1.0)))
    return _let(weighed, lambda w: _let(limit(w), lambda cut: F.transform(F.filter(w, lambda t: t["p"] > cut), lambda t: t["span"])))


def secret_spans(documents: DataFrame, text: str = "text", spans: str = "spans", false_clearance: float = FALSE_CLEARANCE) -> DataFrame:
    """``documents`` with one more column: the secrets of every text as ``array<struct<start, kind, end>>``, by start.

    ``kind`` is a place in ``KINDS``; ``start`` and ``end`` count characters,
    end exclusive. Known forms of different kinds may overlap; ``random`` runs
    never overlap a known form. Null and empty texts have no spans. The new
    column replaces one of the same name; other columns and repeated rows stay.
    """
    own = spare_prefix(documents)
    base_spans, runs, judged = f"{own}known", f"{own}runs", f"{own}tested"
    body = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(_matches(body, ASSIGNED, 0, ASSIGNED_CHARACTERS), _matches(body, ACCESS, 1), _matches(body, HEX, 2))
    fresh = F.filter(
        _matches(body, RUN, 3),
        lambda r: ~F.exists(base_spans, lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])),
    )
    tested = F.transform(runs, lambda r: F.struct(
        randomness(F.substring(body, r["start"] + 1, r["end"] - r["start"])).alias("p"),
        (r["end"] - r["start"]).alias("length"), r.alias("span"),
    ))
    suspicious = F.when(F.size(runs) > 0, _not_cleared(F.col(judged), false_clearance)).otherwise(F.array().cast(SPANS))
    return (
        documents.withColumn(base_spans, known).withColumn(runs, fresh).withColumn(judged, tested)
        .withColumn(spans, F.sort_array(F.concat(base_spans, suspicious)))
        .drop(base_spans, runs, judged)
    )


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every stretch covered by ``spans`` replaced by ``mask``; a null text stays null."""
    merged = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("upto"), F.array().cast("array<string>").alias("parts")),
        lambda a, s: F.when(s["end"] <= a["upto"], a).otherwise(F.struct(
            s["end"].alias("upto"),
            F.when(s["start"] < a["upto"], a["parts"])
            .otherwise(F.concat(a["parts"], F.array(F.substring(text, a["upto"] + 1, s["start"] - a["upto"]), F.lit(mask)))).alias("parts"),
        )),
        lambda a: F.concat(F.array_join(a["parts"], ""), F.substring(text, a["upto"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, merged).otherwise(text)
