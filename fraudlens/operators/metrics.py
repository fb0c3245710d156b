"""Classification metrics over scored rows, grouped by any key (model, fold, ...).

F1 is that of the positive class only, and average precision is the step sum over
distinct scores without interpolation; MLlib's ``f1`` (class-weighted) and
``areaUnderPR`` (trapezoids) compute different numbers, so both are built here from
counts. Average precision needs running totals in descending score order; these are
computed per (group, score bucket) and stitched with a small table of bucket totals,
so no single task sorts a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.operators.joins import join_on_keys
from fraudlens.operators.quantiles import value_bucket


def score_bucket(score: Column) -> Column:
    """A monotone bucket of a score, narrow near 0 and near 1, where most scores lie."""
    middle = F.lit(2) * value_bucket(F.lit(0.5))
    return F.when(score <= 0.5, value_bucket(score)).otherwise(middle - value_bucket(F.lit(1.0) - score))


def confusion_counts(df: DataFrame, keys: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tn, fp, fn, tp and class supports per group; all four cells always present."""
    y, p = F.col(label), F.col(prediction)
    out = df.groupBy(*keys).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )
    return out.withColumns(
        {"positive_support": F.col("tp") + F.col("fn"), "negative_support": F.col("tn") + F.col("fp")}
    )


def f1_column(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> F.Column:
    """2 tp / (2 tp + fp + fn), 0 when the denominator is 0."""
    den = 2 * F.col(tp) + F.col(fp) + F.col(fn)
    return F.when(den > 0, (2 * F.col(tp)).cast("double") / den).otherwise(F.lit(0.0))


def average_precision(
    df: DataFrame, keys: list[str], label: str = "label", score: str = "probability"
) -> DataFrame:
    """Sum over distinct scores s (descending) of (recall step) * precision at s.

    Tied scores form one step. 0 when a group has no positives.
    """
    per_score = df.groupBy(*keys, score).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(label).cast("long")).alias("_pos")
    )
    # Negated, so that ascending buckets hold descending scores.
    per_score = per_score.withColumn("_sb", -score_bucket(F.col(score).cast("double")))
    bucket_tot = per_score.groupBy(*keys, "_sb").agg(F.sum("_n").alias("_bn"), F.sum("_pos").alias("_bpos"))
    before = Window.partitionBy(*keys).orderBy("_sb").rowsBetween(Window.unboundedPreceding, -1)
    bucket_off = bucket_tot.select(
        *keys, "_sb",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum("_bpos").over(before), F.lit(0)).alias("_pos0"),
    )
    upto = Window.partitionBy(*keys, "_sb").orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, 0)
    running = join_on_keys(per_score, bucket_off, [*keys, "_sb"]).select(
        *keys, "_pos",
        (F.col("_n0") + F.sum("_n").over(upto)).alias("_cum_n"),
        (F.col("_pos0") + F.sum("_pos").over(upto)).alias("_cum_pos"),
    )
    return running.groupBy(*keys).agg(
        F.sum("_pos").alias("_p"), F.sum(F.col("_pos") * F.col("_cum_pos") / F.col("_cum_n")).alias("_s")
    ).select(*keys, F.when(F.col("_p") > 0, F.col("_s") / F.col("_p")).otherwise(F.lit(0.0)).alias("average_precision"))


def cv_summary(per_fold: DataFrame, keys: list[str], fold: str = "fold") -> DataFrame:
    """Mean and population standard deviation of f1 and average precision over folds."""
    return per_fold.groupBy(*keys).agg(
        F.count(fold).cast("int").alias("folds"),
        F.avg("f1").alias("f1_mean"),
        F.stddev_pop("f1").alias("f1_std"),
        F.avg("average_precision").alias("ap_mean"),
        F.stddev_pop("average_precision").alias("ap_std"),
    )


def evaluate(df: DataFrame, keys: list[str], label: str = "label", prediction: str = "prediction",
             score: str = "probability") -> DataFrame:
    """Confusion counts, supports, f1 and average precision per group."""
    cm = confusion_counts(df, keys, label, prediction).withColumn("f1", f1_column())
    ap = average_precision(df, keys, label, score)
    return join_on_keys(cm, ap, keys).select(
        *keys, "tn", "fp", "fn", "tp", "positive_support", "negative_support", "f1", "average_precision"
    )


# Kinds of explained examples, in report order.
EXAMPLE_KINDS = ["true_positive", "false_positive", "false_negative"]


def pick_examples(scored: DataFrame, key: str, id_col: str, label: str = "label", prediction: str = "prediction",
                  score: str = "probability") -> DataFrame:
    """One true positive, false positive and false negative per group.

    "First" is the smallest id. Fallbacks: true positive -> the highest score overall;
    false positive -> the highest-scored negative; false negative -> the lowest-scored
    positive; score ties go to the smallest id. A kind whose fallback class is absent
    takes the true-positive pick.
    """
    y, p, s, i = F.col(label), F.col(prediction), F.col(score), F.col(id_col)

    def first(cond):
        return F.min(F.when(cond, i))

    def best(cond, order):
        return F.min_by(F.when(cond, i), F.when(cond, order))

    picks = scored.groupBy(key).agg(
        F.coalesce(first((y == 1) & (p == 1)), F.min_by(i, F.struct(-s, i))).alias("true_positive"),
        F.coalesce(first((y == 0) & (p == 1)), best(y == 0, F.struct(-s, i))).alias("false_positive"),
        F.coalesce(first((y == 1) & (p == 0)), best(y == 1, F.struct(s, i))).alias("false_negative"),
    )
    picks = picks.withColumns(
        {
            "false_positive": F.coalesce("false_positive", "true_positive"),
            "false_negative": F.coalesce("false_negative", "true_positive"),
        }
    )
    long = picks.select(
        key,
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias(id_col)) for k in EXAMPLE_KINDS])
        ).alias("pick"),
    ).select(key, "pick.kind", f"pick.{id_col}")
    return long.join(scored.select(key, id_col, score, label, prediction), [key, id_col]).select(
        key, "kind", id_col, score, label, prediction
    )


def explanation_sample(holdout_ids: DataFrame, picks: DataFrame, key: str, id_col: str, size: int = 4_000,
                       salt: str = "explain") -> DataFrame:
    """At most ``size`` distinct ids per group, always including the picks.

    Groups with at most ``size`` ids keep all of them; larger groups keep their picks
    plus the first other ids in hash order until ``size`` is reached.
    """
    from fraudlens.operators.sampling import first_in_hash_order

    ids = holdout_ids.select(key, id_col).distinct()
    chosen = picks.select(key, id_col).distinct()
    others = ids.join(chosen, [key, id_col], "left_anti")
    # One row per group: the number of groups bounds it.
    quotas = chosen.groupBy(key).agg((F.lit(size) - F.count(F.lit(1))).alias("_quota"))
    quotas = ids.select(key).distinct().join(quotas, key, "left").select(
        key, F.coalesce("_quota", F.lit(size)).cast("long").alias("_quota")
    )
    return chosen.unionByName(first_in_hash_order(others, quotas, [key], [id_col], salt))
