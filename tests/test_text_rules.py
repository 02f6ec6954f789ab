"""Text rules checked against plain Python on many random strings (one Spark job per rule)."""

import random

from pyspark.sql import functions as F

from tidemark.functions.text import UNKNOWN_TYPE, has_field_text, strip_space, type_label
from tidemark.operators.catalog import COMPOSITE_PREFIX

# Python's str.strip() white space, plus characters that look like it but are not (zero-width space, BOM).
SPACES = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2005\u200a\u2028\u2029\u202f\u205f\u3000"
LOOKALIKES = "\u200b\ufeff"
LETTERS = "abcXYZ(),_9\u00e9\u6771"


def _random_texts(seed: int, n: int = 400):
    rng = random.Random(seed)
    alphabet = SPACES + LOOKALIKES + LETTERS + ",,"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(n)]
    return texts + [None, "", " ", "a , b", ",,", " ,a, ,b ,"]


def test_strip_and_type_label_match_python(spark):
    texts = _random_texts(1)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.s, r.label) for r in df.select("i", strip_space(F.col("t")).alias("s"), type_label(F.col("t")).alias("label")).collect()}
    for i, t in enumerate(texts):
        stripped = None if t is None else t.strip()
        label = UNKNOWN_TYPE if not stripped else stripped.upper()
        assert got[i] == (stripped, label), repr(t)


def test_join_condition_split_matches_python(spark):
    from tidemark.operators.catalog import join_condition_fields

    texts = [t for t in _random_texts(2) if t]
    rows = [("n", "n.out", "output", 9000, f"c{i}", i + 1, "Composite", t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "namespace string, dataset string, tier string, rec_type int, column_name string, ordinal int, mapping string, join_condition string")
    got = {}
    for r in join_condition_fields(lines).collect():
        got.setdefault(r.column_name, []).append((r.position, r.field, r.description))
    for i, t in enumerate(texts):
        fields = [p.strip() for p in t.split(",") if p.strip()]
        want = [(k + 1, f, COMPOSITE_PREFIX + ", ".join(t.split(","))) for k, f in enumerate(fields)]
        assert sorted(got.get(f"c{i}", [])) == want, repr(t)
    flags = {r.t: r.h for r in spark.createDataFrame([(t,) for t in texts], "t string").select("t", has_field_text(F.col("t")).alias("h")).collect()}
    for t in texts:
        assert flags[t] == any(ch not in SPACES + "," for ch in t), repr(t)
