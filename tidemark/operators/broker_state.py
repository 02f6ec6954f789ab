"""The state of all monitored brokers at many moments at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.metrics import LABELS, OFFLINE_REPLICAS, REPLICA_MANAGER, UP, seconds

COUNTS = ["n_up", "n_down", "n_offline"]
SLICE_SECONDS = 3600


def state_changes(samples: DataFrame, lookback, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """``t, n_up, n_down, n_offline``: by how much each count changes at microsecond ``t``.

    A sample holds from its own time until the next sample of its series, but
    for less than ``lookback``. The next sample is looked up within a slice of
    time, and only its slices' first samples are ordered over a whole series.
    """
    offline = (F.col("metric") == REPLICA_MANAGER) & (F.col("name") == OFFLINE_REPLICAS)
    rows = samples.where(((F.col("metric") == UP) | offline) & F.col("value").isNotNull())
    t = F.unix_micros("ts")
    points = rows.groupBy(*LABELS, F.floor(t / (slice_seconds * 1_000_000)).alias("slice"), t.alias("t")).agg(F.max("value").alias("value"))
    following = F.lead("t").over(Window.partitionBy(*LABELS, "slice").orderBy("t"))
    firsts = points.groupBy(*LABELS, "slice").agg(F.min("t").alias("first"))
    firsts = firsts.withColumn("next_first", F.lead("first").over(Window.partitionBy(*LABELS).orderBy("slice"))).drop("first")
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"f.{c}")) for c in [*LABELS, "slice"]]
    held = points.withColumn("following", following).alias("p").join(firsts.alias("f"), same).select("p.*", "f.next_first")
    until = F.least(F.coalesce("following", "next_first"), F.col("t") + seconds(lookback) * 1_000_000)
    flag = lambda condition: F.when(condition, 1).otherwise(0).cast("long")
    is_up = F.col("metric") == UP
    counted = held.select(
        "t", until.alias("until"), flag(is_up & (F.col("value") == 1)).alias("n_up"), flag(is_up & (F.col("value") == 0)).alias("n_down"),
        flag(~is_up & (F.col("value") > 0) & ~F.isnan("value")).alias("n_offline"),
    ).where("n_up + n_down + n_offline > 0")
    ends = F.array(F.struct("t", *COUNTS), F.struct(F.col("until").alias("t"), *[(-F.col(c)).alias(c) for c in COUNTS]))
    return counted.select(F.explode(ends).alias("e")).select("e.*").groupBy("t").agg(*[F.sum(c).alias(c) for c in COUNTS])


def broker_state_at(moments: DataFrame, moment: str, samples: DataFrame, lookback, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """``moments`` with the number of targets that were up, down or had offline replicas at the timestamp ``moment``.

    An as-of join by running sums: changes and moments are summed up slice by
    slice, and only one row per slice is ordered as a whole. Moments without
    any recent sample have zero counts.
    """
    zero = [F.lit(0).cast("long").alias(c) for c in COUNTS]
    asked = moments.select(F.unix_micros(moment).alias("t")).where("t is not null").distinct().select("t", *zero, F.lit(True).alias("asked"))
    events = state_changes(samples, lookback, slice_seconds).withColumn("asked", F.lit(False)).unionByName(asked)
    events = events.withColumn("slice", F.floor(F.col("t") / (slice_seconds * 1_000_000)))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = events.groupBy("slice").agg(*[F.sum(c).alias(c) for c in COUNTS])
    carried = slices.select("slice", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in COUNTS])
    so_far = Window.partitionBy("slice").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = events.select("slice", "t", "asked", *[F.sum(c).over(so_far).alias(c) for c in COUNTS]).where("asked").join(carried, "slice")
    states = sums.select("t", *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in COUNTS])
    return moments.join(states, F.unix_micros(moment) == F.col("t"), "left").select(*moments.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS])
