"""Exact quantiles with linear interpolation, in two distributed passes.

Spark's exact ``percentile`` keeps a count per distinct value and merges a group's whole
map in one task, so memory grows with the distinct values of the largest group. Here the
values are first counted per (group, bucket), where the bucket is a monotone function of
the value on a log scale (about 0.3 % wide); bucket counts give each bucket's starting
rank. Only the one or two buckets holding each wanted rank are then resolved, by counting
distinct values inside them. No task ever holds more than a bucket's distinct values.

The result at probability ``p`` interpolates between the values at 0-based ranks
``floor(p (n - 1))`` and ``ceil(p (n - 1))`` of the ``n`` sorted non-null values, like
Spark's ``percentile`` and DuckDB's ``quantile_cont``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per doubling of |value|.
STEPS_PER_OCTAVE = 256
_OFFSET = 400_000


def value_bucket(v: Column) -> Column:
    """A monotone (non-decreasing) integer bucket of a double."""
    mag = F.floor(F.log2(F.abs(v)) * STEPS_PER_OCTAVE) + _OFFSET
    return F.when(v > 0, mag).when(v < 0, -mag).otherwise(F.lit(0)).cast("long")


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                    names: list[str] | None = None, every_group: bool = True) -> DataFrame:
    """One row per group: the interpolated quantiles of ``value`` (null when no value).

    Without ``every_group``, groups that have no value get no row, which saves a pass over ``df``.
    """
    names = names or [f"q{i}" for i in range(len(probs))]
    v = F.col(value).cast("double")
    vals = df.select(*keys, v.alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    vals = vals.withColumn("_b", value_bucket(F.col("_v")))
    buckets = vals.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(*keys)
    buckets = buckets.withColumn("_start", F.coalesce(F.sum("_bn").over(before), F.lit(0))).withColumn(
        "_n", F.sum("_bn").over(every)
    )
    # The wanted ranks per group: 2 per probability.
    targets = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1)
        targets += [
            F.struct(F.lit(i).alias("q"), F.lit(0).alias("side"), F.floor(pos).cast("long").alias("rank"),
                     (pos - F.floor(pos)).alias("frac")),
            F.struct(F.lit(i).alias("q"), F.lit(1).alias("side"), F.ceil(pos).cast("long").alias("rank"),
                     (pos - F.floor(pos)).alias("frac")),
        ]
    wanted = buckets.withColumn("_t", F.explode(F.array(*targets))).filter(
        (F.col("_t.rank") >= F.col("_start")) & (F.col("_t.rank") < F.col("_start") + F.col("_bn"))
    ).select(*keys, "_b", "_start", "_n", "_t")
    target_buckets = wanted.select(*keys, "_b").distinct()
    # Rows of the target buckets only, counted per distinct value.
    inside = vals.join(target_buckets, [*keys, "_b"]).groupBy(*keys, "_b", "_v").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_cum", F.sum("_c").over(upto))
    located = wanted.join(inside, [*keys, "_b"]).filter(
        (F.col("_t.rank") - F.col("_start") < F.col("_cum"))
        & (F.col("_t.rank") - F.col("_start") >= F.col("_cum") - F.col("_c"))
    ).select(*keys, F.col("_t.q").alias("q"), F.col("_t.side").alias("side"), F.col("_t.frac").alias("frac"), "_v")
    per_q = located.groupBy(*keys, "q").agg(
        F.max(F.when(F.col("side") == 0, F.col("_v"))).alias("lo"),
        F.max(F.when(F.col("side") == 1, F.col("_v"))).alias("hi"),
        F.max("frac").alias("frac"),
    ).withColumn("val", F.col("lo") + F.col("frac") * (F.col("hi") - F.col("lo")))
    wide = per_q.groupBy(*keys).agg(*[F.max(F.when(F.col("q") == i, F.col("val"))).alias(n) for i, n in enumerate(names)])
    if keys and every_group:
        # Groups whose values are all null still get a row, with null quantiles.
        return df.select(*keys).distinct().join(wide, keys, "left")
    return wide


def exact_quantiles_local(values: list[float], p: float) -> float:
    """The same rule on a Python list (for checking)."""
    s = sorted(values)
    pos = p * (len(s) - 1)
    lo, hi = s[math.floor(pos)], s[math.ceil(pos)]
    return lo + (pos - math.floor(pos)) * (hi - lo)
