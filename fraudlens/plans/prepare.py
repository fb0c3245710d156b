"""Prepare stage: raw inputs to processed tables, class-share reports and the profile.

One enriched purchase table is computed and written first; every later output reads
the written table, so the cleaning, de-duplication and geolocation run once and the
outputs do not hold the whole lineage. Every output replaces what an earlier run left,
so a rerun after a stop never appends.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import cleaning, encoding, geo, profile, resampling, sampling, users
from fraudlens.session import use_utc
from fraudlens.sources import load_raw_inputs
from fraudlens.sources.sinks import write_csv_report, write_table, write_text

SMOTE_SAMPLE_ROWS = 50_000
TOP_COUNTRIES_IN_REPORT = 5


def smote_sample_rows(enriched: DataFrame) -> DataFrame:
    """Dummy-encoded purchases (three numerics and dummy names) for the oversampling check."""
    numeric = ["time_since_signup_hours", "hour_of_day", "purchase_value"]
    return enriched.select(
        "purchase_id",
        F.col("class").alias("label"),
        F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numeric]).alias("features"),
        encoding.dummy_encode(enriched).alias("dummies"),
    )


def smote_balance(enriched: DataFrame, n: int = SMOTE_SAMPLE_ROWS) -> DataFrame:
    """Label shares after SMOTE on a capped sample of dummy-encoded purchases."""
    sample = sampling.capped_sample(smote_sample_rows(enriched), n, id_col="purchase_id", salt="smote_sample")
    resampled = resampling.smote(sample, "label", "purchase_id", dummies="dummies")
    return resampling.smote_class_balance(resampled)


def profile_rows(enriched: DataFrame, features: DataFrame, cards: DataFrame, smote_shares: DataFrame) -> DataFrame:
    """The profile report as (metric, key, value) rows."""
    shapes = profile.table_shapes(
        {"enriched_purchases": enriched, "user_features": features, "card_transactions": cards}
    )
    parts = [
        shapes.select(F.lit("rows").alias("metric"), F.col("table_name").alias("key"), F.col("rows").cast("double").alias("value")),
        shapes.select(F.lit("columns"), F.col("table_name"), F.col("columns").cast("double")),
        profile.missing_share(enriched, "time_since_signup_hours").select(
            F.lit("time_since_signup_missing_share"), F.lit(None).cast("string"), F.col("missing_share")
        ),
        profile.median_by_class(enriched, "time_since_signup_hours").select(
            F.lit("median_time_since_signup_by_class"), F.col("class").cast("string"), F.col("median_hours")
        ),
        profile.class_balance(enriched, "class").select(
            F.lit("fraud_class_distribution"), F.col("label").cast("string"), F.col("share")
        ),
        profile.class_balance(cards, "Class").select(
            F.lit("credit_class_distribution"), F.col("label").cast("string"), F.col("share")
        ),
        smote_shares.select(F.lit("smote_distribution"), F.col("label").cast("string"), F.col("share")),
        profile.top_by_rate(profile.rate_by_group(enriched, "country"), "country", TOP_COUNTRIES_IN_REPORT).select(
            F.lit("top_countries_by_fraud_rate"), F.col("country"), F.col("fraud_rate")
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.toDF("metric", "key", "value")


def profile_document(rows: DataFrame) -> str:
    """The profile rows as one JSON document: metric -> key -> value."""
    doc: dict = {}
    for r in rows.collect():
        section = doc.setdefault(r["metric"], {})
        section["" if r["key"] is None else r["key"]] = r["value"]
    return json.dumps(doc, indent=2, sort_keys=True)


def run(spark: SparkSession, raw_dir: str, processed_dir: str, reports_dir: str, fmt: str = "parquet") -> DataFrame:
    """Run the prepare stage; returns the written enriched purchase table."""
    use_utc(spark)
    raw = load_raw_inputs(spark, raw_dir, fmt)
    enriched_path = f"{processed_dir}/enriched_purchases"
    write_table(geo.enrich_with_country(cleaning.clean_purchases(raw["purchases"]), raw["ip_ranges"]), enriched_path)
    enriched = spark.read.parquet(enriched_path)

    features_path = f"{processed_dir}/user_features"
    write_table(users.user_features(enriched), features_path)
    cards_path = f"{processed_dir}/card_transactions"
    write_table(raw["card_transactions"], cards_path)
    features = spark.read.parquet(features_path)
    cards = spark.read.parquet(cards_path)

    write_csv_report(profile.class_balance(enriched, "class", "purchases"),
                     f"{reports_dir}/fraud_class_distribution")
    write_csv_report(profile.class_balance(cards, "Class", "cards"),
                     f"{reports_dir}/creditcard_class_distribution")
    smote_shares = smote_balance(enriched)
    smote_path = f"{reports_dir}/smote_class_distribution"
    write_csv_report(smote_shares, smote_path)
    smote_shares = spark.read.option("header", True).schema("label int, share double").csv(smote_path)

    summary = profile_rows(enriched, features, cards, smote_shares)
    write_text(spark, f"{reports_dir}/profile_summary.json", profile_document(summary))
    return enriched
