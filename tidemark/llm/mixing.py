"""Mixing sources to target weights: a token budget handed down a tree of domains, languages and sources.

Each node passes its budget to its children in proportion to their weights. A
child that cannot use its share leaves the rest to its siblings; only what the
whole family cannot use goes back up. A source then gives whole seeded epochs
of its documents and a prefix of the next one, until its budget is used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import saved, spare_prefix
from tidemark.llm.words import spaced_words

MAX_EPOCHS = 4


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    pairs = [F.lit(x) for pair in weights.get(level, {}).items() for x in pair]
    return F.coalesce(F.create_map(*pairs)[F.col(level)], F.lit(1.0)) if pairs else F.lit(1.0)


def budgets(leaves: DataFrame, levels: list[str], budget: float, weights: Mapping[str, Mapping[str, float]], max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``leaves`` (the level columns and ``tokens``, one row per source) with the ``budget`` of each.

    ``weights`` gives, per level, the relative weight of a value; values that
    are not listed weigh 1, and a weight of zero takes nothing. No source gets
    more than ``max_epochs`` times its tokens, and the budgets add up to
    ``budget`` unless the whole tree is used up.
    """
    # What lies below a weight of zero, at any level, is no room for its ancestors either.
    weighed = F.least(*(_weight(level, weights).cast("double") for level in levels), F.lit(1.0)) > 0
    rooms = leaves.withColumn("room", F.when(weighed, F.col("tokens") * F.lit(max_epochs)).otherwise(0).cast("double"))
    above = None
    for depth, level in enumerate(levels, 1):
        parents, path = levels[: depth - 1], levels[:depth]
        nodes = rooms.groupBy(*path).agg(F.sum("room").alias("room")).withColumn("weight", _weight(level, weights).cast("double"))
        nodes = nodes.join(above, parents) if above is not None else nodes.withColumn("share", F.lit(float(budget)))
        family = Window.partitionBy(*parents)
        order = family.orderBy(F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(0.0), level)
        used = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        sharing = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        # A child is full when its room is below the share that it and all roomier siblings could get.
        full = F.col("room") * sharing <= (F.col("share") - used) * F.col("weight")
        nodes = nodes.withColumn("full", full | (F.col("weight") <= 0))
        left = F.col("share") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(family)
        open_weight = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(family)
        above = nodes.select(*path, F.when(F.col("full"), F.col("room")).otherwise(left * F.col("weight") / F.nullif(open_weight, F.lit(0.0))).alias("share"))
    return leaves.join(above.withColumnRenamed("share", "budget"), levels)


def _order(doc_id: str, seed: int, epoch: Column) -> Column:
    """A document's place in an epoch: a seeded hash of its id, as spread out as random numbers."""
    return F.xxhash64(F.col(doc_id), F.lit(seed), epoch.cast("int"))


def mix(
    documents: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]], share: float = 1.0,
    seed: int = 0, max_epochs: int = MAX_EPOCHS, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """The mixed corpus: rows of ``documents`` with ``epoch``, the number of earlier times the row was taken.

    ``levels`` names the tree's levels from the top, each with its expression
    over ``documents``; null counts as an empty value. The budget is ``share``
    of all words. A source's budget is met to within one document. Texts
    without words cost nothing and come with the prefix that holds them. Rows
    that repeat an id have the same place, so they are taken together. An
    ``epoch`` column in the input is replaced; all others stay, whatever their names.
    """
    own = spare_prefix(documents)
    level_names = {n: f"{own}level_{n}" for n in levels}
    names = list(level_names.values())
    whole, rest, end, last_slice, taken = (f"{own}{n}" for n in ("epochs", "rest", "end", "slice", "times"))
    keyed = documents.withColumns({level_names[n]: F.coalesce(c.cast("string"), F.lit("")) for n, c in levels.items()})
    read = saved(keyed.select(F.col(doc_id).alias("id"), *names, F.size(spaced_words(F.col(text))).alias("tokens")), "mixing-documents")
    leaves = read.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = read.agg(F.sum("tokens")).first()[0] or 0
    plan = budgets(leaves, names, share * total, {level_names[n]: w for n, w in weights.items() if n in level_names}, max_epochs)
    epochs = F.coalesce(F.floor(F.col("budget") / F.nullif(F.col("tokens"), F.lit(0)) + 1e-9), F.lit(0)).cast("int")
    plan = saved(
        plan.select(*names, epochs.alias(whole), F.greatest(F.lit(0.0), F.col("budget") - epochs * F.col("tokens")).alias(rest)),
        "mixing-plan",
    )
    # The place where a source's last, partial epoch ends: sums of 4096 slices find the slice, its own rows the place.
    placed = read.join(plan, names).withColumn("place", _order("id", seed, F.col(whole))).withColumn("slice", F.shiftright("place", 52))
    slices = placed.groupBy(*names, "slice").agg(F.sum("tokens").alias("n"), F.first(rest).alias("rest"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = (
        slices.withColumn("before", before).where(F.col("before") <= F.col("rest"))
        .groupBy(*names).agg(F.max(F.struct("slice", "before")).alias("last")).select(*names, "last.*")
    )
    upto = F.col("before") + F.sum("tokens").over(Window.partitionBy(*names, "slice").orderBy("place"))
    ends = placed.join(last, [*names, "slice"]).withColumn("upto", upto).groupBy(*names).agg(
        F.max(F.when(F.col("upto") <= F.col(rest), F.col("place"))).alias(end), F.min("slice").alias(last_slice)
    )
    cuts = saved(plan.join(ends, names, "left"), "mixing-cuts")
    place = _order(doc_id, seed, F.col(whole))
    within = (F.shiftright(place, 52) < F.col(last_slice)) | (place <= F.col(end))
    times = F.col(whole) + F.when(within, 1).otherwise(0)
    return (
        keyed.join(cuts, names)
        .withColumn(taken, times).where(F.col(taken) > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col(taken) - 1)))
        .drop(taken, whole, rest, end, last_slice, *names)
    )
