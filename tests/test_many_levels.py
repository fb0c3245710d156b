"""One-hot slots over more levels than a dense block could hold."""

from __future__ import annotations

from pyspark.sql import functions as F

from fraudlens.operators.encoding import level_slots, with_slots


def test_slots_of_two_hundred_thousand_levels(spark):
    n = 200_000
    rows = spark.range(n).select("id", F.format_string("%07d", "id").alias("a"), F.when(F.col("id") % 3 > 0, (F.col("id") % 3).cast("string")).alias("b"))
    slots = level_slots(rows, ["a", "b"])
    assert slots.count() == n + 2
    more = rows.union(spark.createDataFrame([(-1, "unseen", "2"), (-2, None, None)], "id long, a string, b string"))
    wrong = with_slots(more, slots, ["a", "b"]).filter(
        F.col("slots") != F.when(F.col("id") == -1, F.array(F.lit(n + 1))).when(F.col("id") == -2, F.array().cast("array<int>"))
        .when(F.col("id") % 3 == 0, F.array(F.col("id").cast("int"))).otherwise(F.array(F.col("id").cast("int"), (n - 1 + F.col("id") % 3).cast("int"))))
    assert wrong.count() == 0 and with_slots(more, slots, ["a", "b"]).count() == n + 2


def test_no_rows_have_no_levels(spark):
    rows = spark.createDataFrame([], "a string")
    assert level_slots(rows, ["a"]).count() == 0 and with_slots(rows, level_slots(rows, ["a"]), ["a"]).count() == 0
