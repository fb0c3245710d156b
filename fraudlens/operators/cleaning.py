"""Cleaning of raw purchases.

Order matters and follows the prepare stage: parse both times, drop whole-row repeats,
then normalise text. Rows that differ only in case or padding therefore both survive
the de-duplication and may become identical afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import (
    hours_between,
    parse_utc,
    strip_unicode,
    utc_date,
    utc_hour,
    weekday_name,
)

PURCHASE_COLUMNS = [
    "purchase_id",
    "user_id",
    "signup_time",
    "purchase_time",
    "purchase_value",
    "device_id",
    "source",
    "browser",
    "sex",
    "age",
    "ip_address",
    "class",
]

CLEAN_COLUMNS = PURCHASE_COLUMNS + [
    "time_since_signup_hours",
    "hour_of_day",
    "day_of_week",
    "purchase_day",
]

# Category columns that are trimmed and lower-cased; device ids are only lower-cased.
STRIPPED_CATEGORIES = ("source", "browser", "sex")
LOWERED_ONLY = ("device_id",)


def parse_purchase_times(df: DataFrame, cols: tuple[str, ...] = ("signup_time", "purchase_time")) -> DataFrame:
    """Replace the time text columns by UTC timestamps."""
    return df.withColumns({c: parse_utc(F.col(c)) for c in cols})


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one row of every group of rows equal in all columns (nulls equal nulls)."""
    return df.dropDuplicates()


def normalize_purchase_strings(
    df: DataFrame,
    stripped: tuple[str, ...] = STRIPPED_CATEGORIES,
    lowered_only: tuple[str, ...] = LOWERED_ONLY,
) -> DataFrame:
    """Trim Unicode white space and lower-case categories; device ids keep their spaces."""
    changes = {c: F.lower(strip_unicode(F.col(c))) for c in stripped}
    changes.update({c: F.lower(F.col(c)) for c in lowered_only})
    return df.withColumns(changes)


def add_time_since_signup(df: DataFrame, signup: str = "signup_time", purchase: str = "purchase_time") -> DataFrame:
    """Hours from signup to purchase, negative values kept, null if either is null."""
    return df.withColumn("time_since_signup_hours", hours_between(F.col(signup), F.col(purchase)))


def add_calendar_features(df: DataFrame, ts: str = "purchase_time") -> DataFrame:
    """UTC hour of day, full weekday name and calendar date of the purchase."""
    t = F.col(ts)
    return df.withColumns(
        {"hour_of_day": utc_hour(t), "day_of_week": weekday_name(t), "purchase_day": utc_date(t)}
    )


def clean_purchases(raw: DataFrame) -> DataFrame:
    """Parse, de-duplicate, normalise and add signup-lag and calendar columns."""
    return (
        raw.select(*PURCHASE_COLUMNS)
        .transform(parse_purchase_times)
        .transform(drop_duplicate_rows)
        .transform(normalize_purchase_strings)
        .transform(add_time_since_signup)
        .transform(add_calendar_features)
    )
