"""Cases that once gave wrong results."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from fraudlens import queries, session
from fraudlens.functions.ip import ip_to_int
from fraudlens.operators import resampling
from fraudlens.operators.encoding import PurchaseFeatures
from fraudlens.sources.tables import read_table


def test_an_address_with_a_line_break_is_malformed(spark):
    df = spark.createDataFrame([("10.0.0.1\n",), ("123\n",), ("10.0.0.1",)], "ip string")
    assert [r[0] for r in df.select(ip_to_int(F.col("ip"))).collect()] == [None, None, 167772161]


def test_a_constant_column_is_divided_by_one(spark):
    rows = spark.range(5000).select(
        F.lit(2064.88).alias("time_since_signup_hours"), F.col("id").cast("double").alias("purchase_value"), F.lit(30).alias("age"), F.lit(3).alias("hour_of_day"),
        F.lit("SEO").alias("source"), F.lit("Opera").alias("browser"), F.lit("M").alias("sex"), F.lit("Monday").alias("day_of_week"), F.lit("France").alias("country"))
    assert PurchaseFeatures().fit(rows).scaler.stds["time_since_signup_hours"] == 1.0


def test_csv_columns_are_bound_by_name_and_row_ids_may_lack(spark, data_root):
    table = read_table(spark, f"{data_root}/sf0.001", "purchases").select("user_id", "class", "age")
    full = read_table(spark, f"{data_root}/sf0.001", "purchases")
    folder = tempfile.mkdtemp(prefix="csv-")
    full.select(*reversed([c for c in full.columns if c != "purchase_id"])).write.option("header", True).csv(f"{folder}/purchases.csv")
    back = read_table(spark, folder, "purchases", "csv")
    assert back.columns == full.columns
    assert sorted(map(str, back.select("user_id", "class", "age").collect())) == sorted(map(str, table.collect()))
    assert back.filter("purchase_id is not null").count() == 0


def test_an_isolated_row_is_oversampled_as_well(spark):
    # Made-up points: one row of the small class lies far from the others.
    points = [(i, 0, [float(i % 37), 1.0]) for i in range(500)] + [(1000 + i, 1, [i * 0.01, 0.0]) for i in range(99)] + [(2000, 1, [1e6, 0.0])]
    df = spark.createDataFrame(points, "id long, label int, features array<double>")
    out = resampling.smote(df, "label", "id", exact=False)
    assert {r["label"]: r["count"] for r in out.groupBy("label").count().collect()} == {0: 500, 1: 500}


def test_no_shared_folder_is_one_clear_error():
    class Conf:
        def get(self, *_):
            return None

    class Session:
        conf = Conf()
        sparkContext = type("Context", (), {"getCheckpointDir": lambda self: None})()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(Session())


def test_the_profile_report_is_written_as_json(spark, data_root):
    rows = queries.profile_summary(spark, f"{data_root}/sf0.001").collect()
    written = spark.read.text(f"{session.shared_dir(spark)}/fraudlens/profile-summary-*.json", wholetext=True).first()[0]
    assert rows and all(r["metric"] in written for r in rows)
