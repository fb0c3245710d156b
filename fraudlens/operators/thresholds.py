"""Alert thresholds by the money that false alerts and missed fraud cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.operators.metrics import confusion_counts, f1_column, score_bucket
from fraudlens.operators.running import running_sums

MONEY = "decimal(38,6)"


def _cost(false_alerts: Column, missed: Column, alert_cost: float) -> Column:
    return F.round(F.lit(alert_cost) * false_alerts + missed.cast("double"), 2)


def best_thresholds(scored: DataFrame, alert_cost: float) -> DataFrame:
    """Per ``model`` the threshold of lowest cost over its rows, the highest among equals.

    ``scored`` has ``model``, ``label``, ``probability`` and ``amount``. Rows above the threshold
    are alerts. Thresholds tried are 0 and every probability, all from one pass of running sums.
    """
    genuine, missed = F.when(F.col("label") == 0, 1).otherwise(0).cast("long"), F.when(F.col("label") == 1, F.col("amount").cast(MONEY)).otherwise(0).cast(MONEY)
    steps = scored.groupBy("model", F.col("probability").alias("threshold")).agg(F.sum(genuine).alias("genuine"), F.sum(missed).cast(MONEY).alias("missed"))
    zero = scored.select("model").distinct().select("model", F.lit(0.0).alias("threshold"), F.lit(0).cast("long").alias("genuine"), F.lit(0).cast(MONEY).alias("missed"))
    steps = steps.unionByName(zero).groupBy("model", "threshold").agg(F.sum("genuine").alias("genuine"), F.sum("missed").cast(MONEY).alias("missed"))
    sums = running_sums(steps, ["model"], score_bucket(F.col("threshold")), "threshold", {"quiet": "genuine", "lost": "missed"})
    every = steps.groupBy("model").agg(F.sum("genuine").alias("all"))
    priced = sums.join(every, "model").withColumn("cost", _cost(F.col("all") - F.col("quiet"), F.col("lost"), alert_cost))
    best = F.min(F.struct("cost", (-F.col("threshold")).alias("t")))
    return priced.groupBy("model").agg(best.alias("best")).select("model", (F.lit(0.0) - F.col("best.t")).alias("threshold"), F.col("best.cost").alias("tuning_cost"))


def cost_at(scored: DataFrame, threshold: Column, alert_cost: float) -> DataFrame:
    """Per ``model`` the confusion counts, F1 and cost when rows above ``threshold`` are alerts."""
    judged = scored.withColumn("prediction", (F.col("probability") > threshold).cast("int"))
    lost = judged.groupBy("model").agg(F.sum(F.when((F.col("label") == 1) & (F.col("prediction") == 0), F.col("amount").cast(MONEY)).otherwise(0)).alias("lost"))
    counts = confusion_counts(judged, ["model"]).withColumn("f1", f1_column()).join(lost, "model")
    return counts.select("model", "tn", "fp", "fn", "tp", "f1", _cost(F.col("fp"), F.col("lost"), alert_cost).alias("cost"))
