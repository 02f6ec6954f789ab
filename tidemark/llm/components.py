"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import saved


def _to_least(pairs: DataFrame) -> DataFrame:
    """Add to every ``(u, v)`` the smallest node among ``u`` and all its partners, as ``least``."""
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return pairs.join(least, "u")


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (two long columns ``a`` and ``b``); the root is its component's smallest node.

    Every round links each node's larger neighbours, then its smaller ones, to
    the smallest neighbour, until all components are stars. The number of
    rounds grows with the logarithm of the longest path, and only edges are
    shuffled. Loops and repeated edges are ignored; no edges give no rows.
    """
    now = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "component-edges"
    )
    state = None
    while True:
        both = now.union(now.select(F.col("v"), F.col("u")))
        large = _to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _to_least(large)
        now = saved(
            small.select(F.explode(F.array(F.struct("u", F.col("least").alias("v")), F.struct(F.col("v").alias("u"), F.col("least").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct(),
            "component-edges",
        )
        was, state = state, now.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == was:
            break
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
