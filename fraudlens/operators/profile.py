"""Profile statistics of the prepare stage: class shares, group rates, medians, densities.

The tables behind the stage's charts (class bars, country rates, signup-lag density,
card-amount boxes) are produced as DataFrames; drawing them is left to the reader.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.operators.quantiles import exact_quantiles
from fraudlens.session import stored


def class_balance(df: DataFrame, label_col: str, dataset: str | None = None) -> DataFrame:
    """Rows and 0-1 share of each label; the shares of a dataset sum to 1."""
    counts = df.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())  # one row per label: tiny
    out = counts.select("label", "rows", (F.col("rows") / total).alias("share"))
    if dataset is not None:
        out = out.select(F.lit(dataset).alias("dataset"), "*")
    return out


def rate_by_group(df: DataFrame, key: str, label_col: str = "class", rate_name: str = "fraud_rate") -> DataFrame:
    """Mean label and row count per distinct key text; no minimum support."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col(label_col).cast("double")).alias(rate_name)
    )


def top_by_rate(rates: DataFrame, key: str, k: int = 10, rate_name: str = "fraud_rate") -> DataFrame:
    """Ranks 1..k by rate descending, ties by key ascending (byte order).

    ``rates`` holds one row per group (countries), so the global ranking is small; Spark
    also limits each partition to k rows before it.
    """
    w = Window.orderBy(F.desc(rate_name), F.asc(key))
    return (
        rates.select(key, rate_name)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(F.col("rank").cast("int"), key, rate_name)
    )


def median_by_class(df: DataFrame, value_col: str, label_col: str = "class", name: str = "median_hours") -> DataFrame:
    """Exact median per class, interpolating between the two middle values.

    Computed in two distributed passes (see ``quantiles``), so a class holding most rows
    never gathers its distinct values in one task.
    """
    return exact_quantiles(df, [label_col], value_col, [0.5], [name])


def approx_median_by_class(
    df: DataFrame, value_col: str, label_col: str = "class", name: str = "median_hours", accuracy: int = 10_000
) -> DataFrame:
    """Median per class within a rank error of ``n / accuracy``, in bounded memory."""
    return df.groupBy(label_col).agg(F.percentile_approx(value_col, 0.5, accuracy).alias(name))


def missing_share(df: DataFrame, col: str, name: str = "missing_share") -> DataFrame:
    """Fraction of rows where ``col`` is null."""
    return df.agg(F.avg(F.col(col).isNull().cast("double")).alias(name))


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts of named tables."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Bandwidths beyond which a Gaussian kernel is less than 1e-17 of its peak.
KERNEL_REACH = 9.0
# Cells a bandwidth wide are cut into; inside one, the first moments below give the kernel sum to 1e-15.
CELLS_PER_BANDWIDTH = 4
MOMENTS = 12


def _kernel_sum(s: F.Column) -> F.Column:
    """Sum of exp(-(s - t)^2 / 2) over a cell's values t, from their moments m0, m1, ...

    The kernel is exp(-s^2 / 2) times the sum of He_j(s) t^j / j! over j, where He_j are the Hermite
    polynomials; ``m_j`` holds the sum of t^j / j!.
    """
    total = F.lit(0.0)
    for j in range(MOMENTS):
        poly = F.lit(0.0)
        for c in reversed(np.polynomial.hermite_e.herme2poly([0] * j + [1]).tolist()):
            poly = poly * s + F.lit(c)
        total = total + poly * F.col(f"m{j}")
    return F.exp(-0.5 * s * s) * total


def density_by_class(
    df: DataFrame, value_col: str, label_col: str = "class", points: int = 200, cut: float = 3.0
) -> DataFrame:
    """Gaussian kernel density of ``value_col`` per class on an even grid.

    Bandwidth ``h = s * n^(-1/5)`` (Scott's rule with the sample standard deviation);
    the grid runs from ``min - cut*h`` to ``max + cut*h``. Classes with fewer than two
    values or zero spread give no rows. Values are first summed up as moments of narrow cells, in
    one grouping that makes no row per value; each cell then adds to the grid points within
    ``KERNEL_REACH`` bandwidths. Further away a kernel is below a double's precision.
    """
    vals = df.select(F.col(label_col).alias("class"), F.col(value_col).cast("double").alias("v")).filter(
        F.col("v").isNotNull() & ~F.isnan("v")
    )
    # Stored, as the statistics and the kernels both read the values.
    vals = stored(vals, "density-values")
    stats = (
        vals.groupBy("class")
        .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        .filter((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
        .withColumn("x0", F.col("lo") - cut * F.col("h"))
        .withColumn("step", (F.col("hi") - F.col("lo") + 2 * cut * F.col("h")) / F.lit(points - 1))
    )
    # One row per class: its size is the number of labels.
    per_class = F.broadcast(stats.select("class", "h", "x0", "step"))
    width = F.col("h") / CELLS_PER_BANDWIDTH
    placed = vals.join(per_class, "class").withColumn("cell", F.floor((F.col("v") - F.col("x0")) / width))
    placed = placed.withColumn("t", (F.col("v") - F.col("x0") - (F.col("cell") + 0.5) * width) / F.col("h"))
    cells = placed.groupBy("class", "cell").agg(*[F.sum(F.pow("t", F.lit(j)) / math.factorial(j)).alias(f"m{j}") for j in range(MOMENTS)])
    cells = cells.join(per_class, "class").withColumn("middle", (F.col("cell") + 0.5) * width)
    reach = F.lit(KERNEL_REACH) * F.col("h")
    first = F.greatest(F.floor((F.col("middle") - reach) / F.col("step")).cast("int"), F.lit(0))
    last = F.least(F.ceil((F.col("middle") + reach) / F.col("step")).cast("int"), F.lit(points - 1))
    near = cells.withColumn("point", F.explode(F.sequence(first, last)))
    near = near.withColumn("s", (F.col("point") * F.col("step") - F.col("middle")) / F.col("h"))
    sums = near.groupBy("class", "point").agg(F.sum(_kernel_sum(F.col("s"))).alias("ksum"))
    norm = 1.0 / math.sqrt(2 * math.pi)
    grid = stats.select("class", "n", "h", "x0", "step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    return grid.join(sums, ["class", "point"], "left").select(
        F.col("class").cast("int"),
        F.col("point").cast("int"),
        (F.col("x0") + F.col("point") * F.col("step")).alias("x"),
        (F.coalesce("ksum", F.lit(0.0)) * norm / (F.col("n") * F.col("h"))).alias("density"),
    )


def _box_from_quartiles(values: DataFrame, quartiles: DataFrame, label: str) -> DataFrame:
    """Whiskers and outlier counts from per-class quartiles (one row per class).

    A value lies below the low whisker exactly when it lies below ``q1 - 1.5 iqr``
    (the whisker is the smallest value at or above that fence), so one pass over the
    values gives both whiskers and the outlier count.
    """
    q = quartiles.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "fence_lo", F.col("q1") - 1.5 * F.col("iqr")
    ).withColumn("fence_hi", F.col("q3") + 1.5 * F.col("iqr"))
    j = values.join(F.broadcast(q.select(label, "fence_lo", "fence_hi")), label)
    v = F.col("v")
    agg = j.groupBy(label).agg(
        F.min(F.when(v >= F.col("fence_lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("fence_hi"), v)).alias("whisker_high"),
        F.count_if((v < F.col("fence_lo")) | (v > F.col("fence_hi"))).alias("outliers"),
    )
    return q.join(agg, label).select(
        F.col(label).cast("int").alias(label), "rows", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def box_stats_by_class(df: DataFrame, value_col: str = "Amount", label_col: str = "Class") -> DataFrame:
    """Exact quartiles (linear interpolation at p(n-1)), 1.5 IQR whiskers and outliers."""
    values = df.select(label_col, F.col(value_col).alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    rows = values.groupBy(label_col).agg(F.count(F.lit(1)).alias("rows"))
    qs = exact_quantiles(values, [label_col], "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    quartiles = rows.join(qs, label_col).select(label_col, "rows", "q1", "median", "q3")
    return _box_from_quartiles(values, quartiles, label_col)


def approx_box_stats_by_class(
    df: DataFrame, value_col: str = "Amount", label_col: str = "Class", accuracy: int = 10_000
) -> DataFrame:
    """Box statistics from approximate quartiles (rank error at most n / accuracy)."""
    values = df.select(label_col, F.col(value_col).alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    quartiles = values.groupBy(label_col).agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("qs")
    ).select(label_col, "rows", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"), F.col("qs")[2].alias("q3"))
    return _box_from_quartiles(values, quartiles, label_col)
