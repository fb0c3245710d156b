"""Exact-size, repeatable sampling, stratified splits and folds.

Rows are put in *hash order*: ascending 64-bit hash of a per-operator salt and the row
id, then the id, then a hash of the whole row. This order does not depend on the
partitioning, so every result is repeatable. Ranks in that order are computed without
a window over a whole class: the top bits of the hash split each stratum into buckets
(for rows without an id, the top bits of the whole row's hash), a small table of
per-bucket counts gives each bucket's starting offset, and rows are ranked only inside
their (stratum, bucket). When only the first ``n`` rows are wanted, buckets that start
past ``n`` are dropped before any ranking.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.hashing import order_hash, top_bits

BUCKET_BITS = 12
# Target rows per (stratum, bucket): the most one window task sorts.
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKET_BITS = 24


def bucket_bits_for(rows: int, base: int = BUCKET_BITS) -> int:
    """Enough hash bits that a stratum of ``rows`` rows gives buckets of about
    ``ROWS_PER_BUCKET`` rows or fewer (at least ``base`` bits)."""
    need = math.ceil(math.log2(max(rows, 1) / ROWS_PER_BUCKET)) if rows > ROWS_PER_BUCKET else 0
    return max(base, min(MAX_BUCKET_BITS, need))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str], prefix: str):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[f"{prefix}{c}"]) for c in cols])


def _hashed(df: DataFrame, id_cols: list[str], salt: str, bits: int) -> DataFrame:
    """Add both hashes of the order and the bucket, which ascends in that order.

    Rows without an id share one hash and follow each other by the hash of the whole row, whose
    top bits split them into buckets of their own. The rows before and after them in the same
    range of hashes stay apart, as the first and the last bucket of the range.
    """
    half = 1 << (bits - 1)
    without_id = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in id_cols])
    part = (
        F.when(without_id, F.shiftright("_h2", 64 - bits) + half + 1)
        .when(F.col("_h") < order_hash(salt), 0)
        .otherwise(2 * half + 1)
    )
    return (
        df.withColumn("_h", order_hash(salt, *id_cols))
        .withColumn("_h2", F.xxhash64(*[F.col(c) for c in df.columns]))
        .withColumn("_b", top_bits(F.col("_h"), bits).cast("long") * (4 * half) + part)
    )


def _bucket_offsets(hashed: DataFrame, strata: list[str]) -> DataFrame:
    counts = hashed.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))


def _rank_within(hashed: DataFrame, offsets: DataFrame, strata: list[str], id_cols: list[str]) -> DataFrame:
    keys = strata + ["_b"]
    o = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in keys], "_off", *(["_quota"] if "_quota" in offsets.columns else []))
    cond = reduce(lambda a, b: a & b, [hashed[c].eqNullSafe(o[f"_o_{c}"]) for c in keys])
    joined = hashed.join(o, cond).drop(*[f"_o_{c}" for c in keys])
    w = Window.partitionBy(*keys).orderBy("_h", *id_cols, "_h2")
    return joined.withColumn("_rank", F.col("_off") + F.row_number().over(w) - 1)


def hash_rank(df: DataFrame, strata: list[str], id_cols: list[str], salt: str, bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``_rank``: the 0-based position of each row within its stratum in hash order."""
    hashed = _hashed(df, id_cols, salt, bits)
    ranked = _rank_within(hashed, _bucket_offsets(hashed, strata), strata, id_cols)
    return ranked.drop("_h", "_h2", "_b", "_off")


def first_in_hash_order(
    df: DataFrame, quotas: DataFrame, strata: list[str], id_cols: list[str], salt: str, bits: int = BUCKET_BITS
) -> DataFrame:
    """The first ``_quota`` rows of each stratum in hash order (``quotas``: strata + _quota)."""
    hashed = _hashed(df, id_cols, salt, bits)
    offsets = _bucket_offsets(hashed, strata)
    q = quotas.select(*[F.col(c).alias(f"_q_{c}") for c in strata], "_quota")
    wanted = (
        offsets.join(F.broadcast(q), _null_safe_on(offsets, q, strata, "_q_") if strata else F.lit(True))
        .filter(F.col("_off") < F.col("_quota"))
        .drop(*[f"_q_{c}" for c in strata])
    )
    ranked = _rank_within(hashed, wanted, strata, id_cols)
    return ranked.filter(F.col("_rank") < F.col("_quota")).drop("_h", "_h2", "_b", "_off", "_quota", "_rank")


def capped_sample(df: DataFrame, n: int, id_col: str, salt: str = "capped_sample", bits: int | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, the same ones on every run."""
    spark = df.sparkSession
    rows = df.count()
    if rows <= n:
        return df
    quotas = spark.createDataFrame([(0, n)], "_all int, _quota long")
    bits = bits or bucket_bits_for(rows)
    return first_in_hash_order(df.withColumn("_all", F.lit(0)), quotas, ["_all"], [id_col], salt, bits).drop("_all")


def largest_remainder(counts: dict, total: int) -> dict:
    """Share ``total`` out in proportion to ``counts``: floors, then the rows still
    missing one each to the largest fractional remainders, ties to the smaller key."""
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    exact = {k: Fraction(total * c, n) for k, c in counts.items()}
    quota = {k: math.floor(v) for k, v in exact.items()}
    left = total - sum(quota.values())
    order = sorted(counts, key=lambda k: (-(exact[k] - quota[k]), k))
    for k in order[:left]:
        quota[k] += 1
    return quota


def _class_counts(df: DataFrame, label_col: str) -> dict:
    return {r[0]: r[1] for r in df.groupBy(label_col).count().collect()}


def _quota_frame(df: DataFrame, label_col: str, quota: dict) -> DataFrame:
    dtype = dict(df.dtypes)[label_col]
    return df.sparkSession.createDataFrame(list(quota.items()), f"{label_col} {dtype}, _quota long")


def stratified_downsample(
    df: DataFrame, label_col: str, id_col: str, max_rows: int = 60_000, salt: str = "downsample",
    bits: int | None = None,
) -> DataFrame:
    """Whole when at most ``max_rows``; else exactly ``max_rows`` rows in class proportion."""
    counts = _class_counts(df, label_col)
    if sum(counts.values()) <= max_rows:
        return df
    quota = largest_remainder(counts, max_rows)
    bits = bits or bucket_bits_for(max(counts.values()))
    return first_in_hash_order(df, _quota_frame(df, label_col, quota), [label_col], [id_col], salt, bits)


def stratified_split(
    df: DataFrame, label_col: str, id_col: str, test_fraction: float = 0.2, salt: str = "split",
    bits: int | None = None,
) -> DataFrame:
    """Add ``split``: 'test' for ``ceil(test_fraction * n)`` rows shared out by class, else 'train'."""
    counts = _class_counts(df, label_col)
    test = math.ceil(test_fraction * sum(counts.values()))
    quota = largest_remainder(counts, test)
    ranked = hash_rank(df, [label_col], [id_col], salt, bits or bucket_bits_for(max(counts.values(), default=0)))
    q = F.create_map(*[x for k, v in quota.items() for x in (F.lit(k), F.lit(v))]) if quota else F.create_map()
    return ranked.withColumn(
        "split", F.when(F.col("_rank") < F.coalesce(q[F.col(label_col)], F.lit(0)), "test").otherwise("train")
    ).drop("_rank")


def stratified_folds(
    df: DataFrame, label_col: str, id_col: str, k: int = 5, salt: str = "folds", bits: int | None = None
) -> DataFrame:
    """Add ``fold`` 0..k-1; within each class the fold sizes differ by at most one."""
    if bits is None:
        bits = bucket_bits_for(max(_class_counts(df, label_col).values(), default=0))
    ranked = hash_rank(df, [label_col], [id_col], salt, bits)
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_rank")
