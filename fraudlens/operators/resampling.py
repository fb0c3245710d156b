"""SMOTE oversampling (Chawla et al., 2002) with an exact, distributed neighbour search.

Every smaller class is grown to the majority count with synthetic rows
``x + u (y - x)``: ``x`` a row of the class, ``y`` one of its ``k`` nearest same-class rows
by Euclidean distance on the unscaled features (``x`` itself excluded, ties by id) and
``u`` in [0, 1). Parents, neighbours and ``u`` come from hashes of the synthetic row's
sequence number, so a run is repeatable.

The neighbour search never pairs all rows of a class. Rows are projected on a fixed
random unit direction; since a projection never lengthens a distance, every row within
distance ``r`` of ``x`` projects within ``r`` of ``x``'s projection. A first pass over the
neighbouring cells of the projection gives each row an upper bound ``r`` on its k-th
neighbour distance; the exact pass then joins each row only with the rows whose
projection lies within ``r`` (a band join on projection cells) and keeps the ``k``
nearest. Rows may also carry a set of dummy names; two rows then differ by one per
name in only one of the sets, which adds to the squared distance and keeps the bound
valid.

``approx_smote`` stops after the first pass: neighbours come from the adjacent cells
only, which is cheaper for very large classes and not exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.hashing import order_hash, unit_interval
from fraudlens.operators.sampling import hash_rank

K_NEIGHBOURS = 5
# Mean number of rows per projection cell; cells this full give each row enough
# first-pass candidates in its own and the two adjacent cells.
ROWS_PER_CELL = 4 * (K_NEIGHBOURS + 1)


def _direction(size: int, seed: int = 42) -> list[float]:
    v = np.random.default_rng(seed).normal(size=size)
    return (v / np.linalg.norm(v)).tolist()


def _dot(features: Column, direction: list[float]) -> Column:
    u = F.array(*[F.lit(float(x)) for x in direction])
    return F.aggregate(F.zip_with(features, u, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)


def _sq_distance(a: Column, b: Column, da: Column | None, db: Column | None) -> Column:
    d = F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x)
    if da is not None:
        d = d + (F.size(F.array_except(da, db)) + F.size(F.array_except(db, da))).cast("double")
    return d


def _class_counts(df: DataFrame, label: str) -> dict:
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def nearest_neighbours(rows: DataFrame, label: str, id_col: str, features: str, dummies: str | None,
                       k: int = K_NEIGHBOURS, exact: bool = True, seed: int = 42) -> DataFrame:
    """``(label, _rank) -> array of k nearest (dist, id, rank, features[, dummies])``.

    ``rows`` must carry a unique ``_rank`` within each label.
    """
    size = len(rows.select(features).first()[0])
    pts = rows.withColumn("_p", _dot(F.col(features), _direction(size, seed)))
    stats = pts.groupBy(label).agg(
        F.min("_p").alias("_lo"), F.max("_p").alias("_hi"), F.count(F.lit(1)).alias("_n")
    ).withColumn(
        "_w",
        F.greatest((F.col("_hi") - F.col("_lo")) / F.greatest(F.col("_n") / F.lit(ROWS_PER_CELL), F.lit(1.0)), F.lit(1e-12)),
    )
    # One row per class.
    pts = pts.join(F.broadcast(stats), label).withColumn("_cell", F.floor((F.col("_p") - F.col("_lo")) / F.col("_w")))
    keep = [label, "_rank", id_col, features, "_p", "_cell"] + ([dummies] if dummies else [])
    pts = pts.select(*keep, "_lo", "_w", "_hi")
    other = pts.select(
        F.col(label).alias("_yl"), F.col("_rank").alias("_yr"), F.col(id_col).alias("_yid"),
        F.col(features).alias("_yf"), F.col("_p").alias("_yp"), F.col("_cell").alias("_ycell"),
        *( [F.col(dummies).alias("_yd")] if dummies else [] ),
    )

    def pairs(query: DataFrame, cells: Column, radius: Column | None) -> DataFrame:
        probe = query.withColumn("_qcell", F.explode(cells))
        cond = (F.col(label) == F.col("_yl")) & (F.col("_qcell") == F.col("_ycell")) & (F.col("_rank") != F.col("_yr"))
        j = probe.join(other, cond)
        if radius is not None:
            j = j.filter(F.abs(F.col("_yp") - F.col("_p")) <= radius)
        d = _sq_distance(F.col(features), F.col("_yf"), F.col(dummies) if dummies else None,
                         F.col("_yd") if dummies else None)
        j = j.withColumn("_d", F.sqrt(d))
        w = Window.partitionBy(label, "_rank").orderBy("_d", "_yid", "_yr")
        return j.withColumn("_nn", F.row_number().over(w)).filter(F.col("_nn") <= k)

    first = pairs(pts, F.sequence(F.col("_cell") - 1, F.col("_cell") + 1), None)
    if not exact:
        # Rows with fewer than k neighbours nearby search their whole class.
        enough = first.groupBy(label, "_rank").agg(F.count(F.lit(1)).alias("_c")).filter(F.col("_c") >= k).drop("_c")
        alone = pts.join(enough, [label, "_rank"], "left_anti").withColumn("_rad", F.col("_hi") - F.col("_lo"))
        cells = F.floor(F.col("_rad") / F.col("_w"))
        wide = pairs(alone, F.sequence(F.col("_cell") - cells - 1, F.col("_cell") + cells + 1), F.col("_rad"))
        near = first.join(enough, [label, "_rank"], "left_semi")
        best = near.unionByName(wide.select(*near.columns))
    else:
        bound = first.groupBy(label, "_rank").agg(F.count(F.lit(1)).alias("_c"), F.max("_d").alias("_r"))
        # Rows with fewer than k first-pass candidates search their whole class.
        radius = F.when(F.col("_c") >= k, F.col("_r")).otherwise(F.col("_hi") - F.col("_lo"))
        probe = pts.join(bound, [label, "_rank"], "left").withColumn("_rad", F.coalesce(radius, F.col("_hi") - F.col("_lo")))
        lo_cell = F.floor((F.col("_p") - F.col("_rad") - F.col("_lo")) / F.col("_w"))
        hi_cell = F.floor((F.col("_p") + F.col("_rad") - F.col("_lo")) / F.col("_w"))
        best = pairs(probe, F.sequence(lo_cell, hi_cell), F.col("_rad"))
    item = F.struct(
        F.col("_d").alias("dist"), F.col("_yid").alias("id"), F.col("_yr").alias("rank"), F.col("_yf").alias("features"),
        *([F.col("_yd").alias("dummies")] if dummies else []),
    )
    return best.groupBy(label, "_rank").agg(F.array_sort(F.collect_list(item)).alias("_neighbours"))


def smote(df: DataFrame, label: str, id_col: str, features: str = "features", dummies: str | None = None,
          k: int = K_NEIGHBOURS, exact: bool = True, salt: str = "smote") -> DataFrame:
    """Input rows (``synthetic`` false) plus synthetic rows up to the majority count.

    Raises ValueError when a smaller class has fewer than ``k + 1`` rows. An empty
    input gives an empty output.
    """
    counts = _class_counts(df, label)
    cols = [id_col, label, features] + ([dummies] if dummies else [])
    original = df.select(*cols, F.lit(False).alias("synthetic"))
    if not counts:
        return original
    majority = max(counts.values())
    grow = {c: majority - n for c, n in counts.items() if n < majority}
    for c, n in counts.items():
        if c in grow and n < k + 1:
            raise ValueError(f"class {c!r} has {n} rows; SMOTE needs at least {k + 1}")
    if not grow:
        return original

    minority = df.filter(F.col(label).isin(list(grow))).select(*cols)
    ranked = hash_rank(minority, [label], [id_col], salt)
    neighbours = nearest_neighbours(ranked, label, id_col, features, dummies, k, exact)

    per_class = F.create_map(*[x for c, d in grow.items() for x in (F.lit(c), F.lit(d))])
    sizes = F.create_map(*[x for c in grow for x in (F.lit(c), F.lit(counts[c]))])
    deficit, n_c = per_class[F.col(label)], sizes[F.col(label)]
    # Each parent makes deficit // n_c rows, the first deficit % n_c in hash order one more.
    quota = F.floor(deficit / n_c) + F.when(F.col("_rank") < F.pmod(deficit, n_c), 1).otherwise(0)
    parents = ranked.join(neighbours, [label, "_rank"]).withColumn("_q", quota.cast("int")).filter(F.col("_q") > 0)
    seq = parents.withColumn("_s", F.explode(F.sequence(F.lit(0), F.col("_q") - 1)))
    pick_hash = order_hash(salt + ":pick", F.col(label), F.col("_rank"), F.col("_s"))
    u = unit_interval(order_hash(salt + ":gap", F.col(label), F.col("_rank"), F.col("_s")))
    nb = F.element_at(F.col("_neighbours"), (F.pmod(pick_hash, F.size("_neighbours")) + 1).cast("int"))
    synth = seq.select(
        F.lit(None).cast(dict(df.dtypes)[id_col]).alias(id_col),
        label,
        F.zip_with(F.col(features), nb["features"], lambda a, b: a + u * (b - a)).alias(features),
        *([F.when(u < 0.5, F.col(dummies)).otherwise(nb["dummies"]).alias(dummies)] if dummies else []),
        F.lit(True).alias("synthetic"),
    )
    return original.unionByName(synth)


def smote_class_balance(resampled: DataFrame, label: str = "label") -> DataFrame:
    """Share of each label among the resampled rows."""
    counts = resampled.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("label", (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"))
