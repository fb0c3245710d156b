"""Per-user behaviour features of the prepare stage.

All features come from one grouping by ``user_id`` after one windowed pass for the gaps
between a user's purchases. A shared account may hold a large share of all rows, so
no step keeps one user's rows together in one task:

* the aggregates are partial (map-side) aggregates; the exact median keeps a count per
  distinct value and the distinct counts are de-duplicated by (user, value) first;
* the previous-purchase gap is computed within (user, time bucket) windows, and the
  first row of each bucket takes the last time of the user's previous non-empty
  bucket from a small table of one row per (user, bucket).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions import utc_date
from fraudlens.operators.quantiles import exact_quantiles

USER_FEATURE_COLUMNS = [
    "user_id",
    "signup_time",
    "first_purchase",
    "last_purchase",
    "purchases",
    "avg_purchase_value",
    "median_purchase_value",
    "total_purchase_value",
    "avg_time_since_signup_hours",
    "share_mobile",
    "share_ads",
    "share_seo",
    "unique_devices",
    "unique_browsers",
    "avg_hour",
    "active_days",
    "transactions_per_day",
    "velocity_24h",
]

# Width of the time buckets that split a user's purchase history for the gap window.
GAP_BUCKET_SECONDS = 3600
# Rows without a purchase time are spread over this many buckets of their user.
UNTIMED_SPREAD = 4096
# Those buckets lie below this number, which no hour of any timestamp reaches.
UNTIMED_BELOW = -(1 << 62)
VELOCITY_SECONDS = 86_400


def with_purchase_gaps(
    df: DataFrame,
    user: str = "user_id",
    ts: str = "purchase_time",
    tie: str = "purchase_id",
    bucket_seconds: int = GAP_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``gap_seconds``: seconds since the user's previous timed row.

    Rows with a time are ordered by (time, ``tie``); the first one and rows without a
    time get null. Identical rows follow each other with a gap of 0.

    Timed rows fall in hour buckets; rows without a time get buckets below all of them, spread by
    a hash of ``tie``. The input
    is therefore used whole in both branches (per-bucket maxima and the rows), so Spark
    can reuse one exchange for it.
    """
    micros = F.unix_micros(F.col(ts))
    bucket = F.when(micros.isNotNull(), F.floor(micros / F.lit(bucket_seconds * 1_000_000))).otherwise(
        F.lit(UNTIMED_BELOW) - F.pmod(F.xxhash64(F.col(tie)), F.lit(UNTIMED_SPREAD))
    )
    rows = df.withColumn("_us", micros).withColumn("_tb", bucket.cast("long"))
    bucket_last = rows.groupBy(user, "_tb").agg(F.max("_us").alias("_last_us"))
    bucket_prev = bucket_last.select(
        user, "_tb", F.lag("_last_us").over(Window.partitionBy(user).orderBy("_tb")).alias("_prev_bucket_us")
    )
    w = Window.partitionBy(user, "_tb").orderBy("_us", tie)
    return (
        rows.join(bucket_prev, [user, "_tb"])
        .withColumn("_prev_us", F.coalesce(F.lag("_us").over(w), F.col("_prev_bucket_us")))
        .withColumn("gap_seconds", (F.col("_us") - F.col("_prev_us")) / F.lit(1_000_000.0))
        .drop("_us", "_tb", "_prev_us", "_prev_bucket_us")
    )


def _share(source: str, value: str) -> F.Column:
    s = F.col(source)
    return F.avg(F.when(s.isNotNull(), (s == value).cast("double")))


def activity_aggregates() -> list[F.Column]:
    """Earliest signup, first and last purchase, and count of timed purchases."""
    return [
        F.min("signup_time").alias("signup_time"),
        F.min("purchase_time").alias("first_purchase"),
        F.max("purchase_time").alias("last_purchase"),
        F.count("purchase_time").alias("purchases"),
    ]


def value_aggregates() -> list[F.Column]:
    """Mean and total value; mean signup lag and purchase hour."""
    return [
        F.avg("purchase_value").alias("avg_purchase_value"),
        F.coalesce(F.sum("purchase_value"), F.lit(0.0)).alias("total_purchase_value"),
        F.avg("time_since_signup_hours").alias("avg_time_since_signup_hours"),
        F.avg("hour_of_day").alias("avg_hour"),
    ]


def source_share_aggregates() -> list[F.Column]:
    """Shares of mobile, ads and seo among rows with a source."""
    return [
        _share("source", "mobile").alias("share_mobile"),
        _share("source", "ads").alias("share_ads"),
        _share("source", "seo").alias("share_seo"),
    ]


def distinct_count_aggregates() -> list[F.Column]:
    """Exact numbers of distinct non-null devices and browsers."""
    return [
        F.count_distinct("device_id").alias("unique_devices"),
        F.count_distinct("browser").alias("unique_browsers"),
    ]


def velocity_aggregate() -> F.Column:
    """Share of rows whose gap is under 24 hours; null gaps count as no."""
    return F.avg(
        F.when(F.col("gap_seconds") < VELOCITY_SECONDS, F.lit(1.0)).otherwise(F.lit(0.0))
    ).alias("velocity_24h")


def purchase_rate_columns() -> dict[str, F.Column]:
    """Day span between first and last purchase (at least 1) and purchases per day."""
    span = F.datediff(utc_date(F.col("last_purchase")), utc_date(F.col("first_purchase")))
    active = F.when(span.isNotNull(), F.greatest(span, F.lit(1))).cast("int")
    return {
        "active_days": active,
        "transactions_per_day": F.when(active.isNotNull(), F.col("purchases") / active),
    }


def user_activity(clean: DataFrame) -> DataFrame:
    return clean.groupBy("user_id").agg(*activity_aggregates())


def with_median_value(per_user: DataFrame, clean: DataFrame) -> DataFrame:
    """Add each user's interpolated median purchase value, found without holding all values of a
    user in one task."""
    medians = exact_quantiles(clean, ["user_id"], "purchase_value", [0.5], ["median_purchase_value"], every_group=False)
    return per_user.join(medians, "user_id", "left")


def user_value_stats(clean: DataFrame) -> DataFrame:
    return with_median_value(clean.groupBy("user_id").agg(*value_aggregates()), clean).select(
        "user_id", "avg_purchase_value", "median_purchase_value", "total_purchase_value", "avg_time_since_signup_hours", "avg_hour")


def user_source_shares(clean: DataFrame) -> DataFrame:
    return clean.groupBy("user_id").agg(*source_share_aggregates())


def user_distinct_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("user_id").agg(*distinct_count_aggregates())


def approx_user_distinct_counts(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct devices and browsers per user, with standard error ``rsd``.

    Sketches merge map-side and have a largest size, so a heavy shared account costs little memory.
    They start as short lists of hashes, so the many users with few values cost a few bytes each,
    and their counts are exact.
    """
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))

    def estimate(column: str) -> F.Column:
        # Hashed first, since a sketch leaves out empty text.
        value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(size))).alias(f"approx_unique_{column.removesuffix('_id')}s")

    return clean.groupBy("user_id").agg(estimate("device_id"), estimate("browser"))


def user_purchase_rate(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("user_id")
        .agg(F.min("purchase_time").alias("first_purchase"), F.max("purchase_time").alias("last_purchase"),
             F.count("purchase_time").alias("purchases"))
        .withColumns(purchase_rate_columns())
        .select("user_id", "active_days", "transactions_per_day")
    )


def velocity_24h(clean: DataFrame, bucket_seconds: int = GAP_BUCKET_SECONDS) -> DataFrame:
    return with_purchase_gaps(clean, bucket_seconds=bucket_seconds).groupBy("user_id").agg(velocity_aggregate())


def user_features(clean: DataFrame, bucket_seconds: int = GAP_BUCKET_SECONDS) -> DataFrame:
    """The 18-column user feature table from clean (or enriched) purchases."""
    gaps = with_purchase_gaps(
        clean.select(
            "purchase_id", "user_id", "signup_time", "purchase_time", "purchase_value", "device_id", "source",
            "browser", "time_since_signup_hours", "hour_of_day",
        ),
        bucket_seconds=bucket_seconds,
    )
    agg = gaps.groupBy("user_id").agg(
        *activity_aggregates(),
        *value_aggregates(),
        *source_share_aggregates(),
        *distinct_count_aggregates(),
        velocity_aggregate(),
    )
    return with_median_value(agg, clean).withColumns(purchase_rate_columns()).select(*USER_FEATURE_COLUMNS)


def append_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored purchases (times parsed, whole-row repeats removed) plus a raw batch."""
    from fraudlens.operators import cleaning

    parsed = cleaning.parse_purchase_times(batch.select(*cleaning.PURCHASE_COLUMNS))
    return history.select(*cleaning.PURCHASE_COLUMNS).unionByName(parsed).dropDuplicates()


def recompute_users(features: DataFrame, history: DataFrame, touched: DataFrame,
                    bucket_seconds: int = GAP_BUCKET_SECONDS) -> DataFrame:
    """Replace the rows of the ``touched`` users by features rebuilt from their history."""
    from fraudlens.operators import cleaning

    rows = history.join(touched, "user_id", "left_semi")
    clean = (
        rows.transform(cleaning.normalize_purchase_strings)
        .transform(cleaning.add_time_since_signup)
        .transform(cleaning.add_calendar_features)
    )
    kept = features.join(touched, "user_id", "left_anti")
    return kept.unionByName(user_features(clean, bucket_seconds))


def merge_user_features(
    features: DataFrame, history: DataFrame, batch: DataFrame, bucket_seconds: int = GAP_BUCKET_SECONDS
) -> tuple[DataFrame, DataFrame]:
    """Upsert the stored user feature table with a batch of raw purchases.

    ``history`` holds the stored purchases after time parsing and whole-row
    de-duplication (before text normalisation), so a re-applied batch adds nothing.
    Only users with rows in the batch are recomputed, from their whole history, so
    medians, distinct counts and gaps stay exact; every other row is kept as stored.
    Returns the new feature table and the new history.
    """
    new_history = append_history(history, batch)
    touched = batch.select("user_id").distinct()
    return recompute_users(features, new_history, touched, bucket_seconds), new_history
