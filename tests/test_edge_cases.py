"""Hand-built rows for the cleaning, geolocation and user-feature rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fraudlens.functions import ip_to_int, parse_utc, strip_unicode
from fraudlens.operators import cleaning, geo, users
from fraudlens.sources import IP_RANGES_SCHEMA, PURCHASES_SCHEMA


def purchases(spark, rows):
    """Raw purchase rows; unspecified columns take plain defaults."""
    base = dict(purchase_id=1, user_id=7, signup_time="2025-01-01 00:00:00", purchase_time="2025-01-02 00:00:00",
                purchase_value=10.0, device_id="DEV", source="SEO", browser="Chrome", sex="M", age=30,
                ip_address="1.2.3.4", **{"class": 0})
    data = [tuple({**base, **r}[f.name] for f in PURCHASES_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(data, PURCHASES_SCHEMA)


def test_offset_time_is_converted_to_utc_calendar(spark):
    df = purchases(spark, [{"purchase_time": "2015-01-01T23:30:00-02:00", "signup_time": "2015-01-01T00:00:00Z"}])
    r = cleaning.clean_purchases(df).first()
    assert r["purchase_time"] == dt.datetime(2015, 1, 2, 1, 30)
    assert (r["hour_of_day"], r["day_of_week"], r["purchase_day"]) == (1, "Friday", dt.date(2015, 1, 2))


def test_same_instant_in_different_forms_parses_equal(spark):
    df = spark.createDataFrame([("2025-03-01T14:30:00+05:30",), ("2025-03-01 09:00:00",), ("2025-03-01T09:00:00Z",)], "t string")
    assert df.select(parse_utc(F.col("t")).alias("ts")).distinct().count() == 1


def test_rows_differing_only_in_case_both_survive(spark):
    df = purchases(spark, [{"source": "SEO"}, {"source": "seo"}, {"source": "seo"}])
    out = cleaning.clean_purchases(df).collect()
    assert [r["source"] for r in out] == ["seo", "seo"]


def test_categories_trim_unicode_space_and_device_keeps_spaces(spark):
    df = purchases(spark, [{"source": "\t Ads ", "device_id": " AB ", "sex": "   "}])
    r = cleaning.normalize_purchase_strings(df).first()
    assert (r["source"], r["device_id"], r["sex"]) == ("ads", " ab ", "")
    assert spark.range(1).select(strip_unicode(F.lit(None).cast("string"))).first()[0] is None


def test_purchase_before_signup_gives_negative_hours(spark):
    df = purchases(spark, [{"signup_time": "2025-01-01 10:30:00", "purchase_time": "2025-01-01 10:00:00"}])
    assert cleaning.clean_purchases(df).first()["time_since_signup_hours"] == -0.5


@pytest.mark.parametrize(
    "text,expected",
    [("1.2.3.4", 16909060), ("0.0.0.0", 0), ("255.255.255.255", 4294967295), ("16777216.7", 16777216),
     ("2693881209", 2693881209), ("256.1.1.1", None), ("01.2.3.4", None), ("1.2.3", None), ("", None),
     (None, None), ("::1", None), ("10.0.0.1 ", None), ("4294967296", None), ("N/A", None), ("1.2.3.4.5", None)],
)
def test_ip_to_int(spark, text, expected):
    df = spark.createDataFrame([(text,)], "ip string")
    assert df.select(ip_to_int(F.col("ip"))).first()[0] == expected


def test_strict_ip_parsing_rejects_fractions(spark):
    df = spark.createDataFrame([("16777216.7",)], "ip string")
    assert df.select(ip_to_int(F.col("ip"), strict=True)).first()[0] is None


def _enrich(spark, ranges, keys, strict=False):
    r = spark.createDataFrame([(str(lo), str(hi), c) for lo, hi, c in ranges], IP_RANGES_SCHEMA)
    p = purchases(spark, [{"purchase_id": i, "ip_address": str(k)} for i, k in enumerate(keys)])
    out = geo.enrich_with_country(cleaning.clean_purchases(p), r, strict=strict)
    return [row["country"] for row in out.orderBy("purchase_id").collect()]


def test_gaps_and_ends_of_ranges(spark):
    ranges = [(10, 19, "A"), (30, 39, "B")]
    assert _enrich(spark, ranges, [10, 19, 20, 30, 40, 5]) == ["A", "A", "Unknown", "B", "Unknown", "Unknown"]
    assert _enrich(spark, ranges, [5], strict=True) == [None]


def test_only_the_nearest_lower_bound_is_tried(spark):
    assert _enrich(spark, [(0, 100, "A"), (10, 20, "B")], [50, 15, 5]) == ["Unknown", "B", "A"]


def test_shared_lower_bound_keeps_widest_range(spark):
    assert _enrich(spark, [(10, 12, "Z"), (10, 20, "B"), (10, 20, "A")], [15]) == ["A"]


def test_asof_join_never_multiplies_rows_and_shuffle_path_agrees(spark):
    ranges = spark.createDataFrame(
        [(str(i * 1000), str(i * 1000 + 500), f"C{i}") for i in range(1, 50)] + [("1000", "1400", "dup")],
        IP_RANGES_SCHEMA,
    )
    keys = spark.range(0, 60_000, 7).select(F.col("id").alias("purchase_id"), F.col("id").alias("ip_int"))
    prepared = geo.prepare_ip_ranges(ranges)
    broadcast = geo.asof_ip_join(keys, prepared)
    shuffled = geo.asof_ip_join(keys, prepared, broadcast_max_rows=0)
    assert broadcast.count() == keys.count()
    assert sorted(broadcast.collect()) == sorted(shuffled.collect())


def _users(spark, rows):
    return users.user_features(cleaning.clean_purchases(purchases(spark, rows))).first()


def test_source_shares_ignore_null_sources(spark):
    r = _users(spark, [{"purchase_id": 1, "source": "ads"}, {"purchase_id": 2, "source": "seo"},
                       {"purchase_id": 3, "source": None}])
    assert (r["share_ads"], r["share_seo"], r["share_mobile"]) == (0.5, 0.5, 0.0)


def test_active_days_is_a_span(spark):
    r = _users(spark, [{"purchase_id": 1, "purchase_time": "2025-01-01 10:00:00"},
                       {"purchase_id": 2, "purchase_time": "2025-01-03 09:00:00"}])
    assert (r["active_days"], r["transactions_per_day"]) == (2, 1.0)


def test_velocity_counts_gaps_strictly_under_a_day(spark):
    r = _users(spark, [{"purchase_id": 1, "purchase_time": "2025-01-01 00:00:00"},
                       {"purchase_id": 2, "purchase_time": "2025-01-01 01:00:00"},
                       {"purchase_id": 3, "purchase_time": "2025-01-02 01:00:00"}])
    assert r["velocity_24h"] == pytest.approx(1 / 3)


def test_single_purchase_user(spark):
    r = _users(spark, [{"purchase_id": 1}])
    assert (r["active_days"], r["velocity_24h"], r["purchases"]) == (1, 0.0, 1)


def test_user_without_timed_purchases(spark):
    r = _users(spark, [{"purchase_id": 1, "purchase_time": None, "purchase_value": None}])
    assert r["active_days"] is None and r["transactions_per_day"] is None and r["purchases"] == 0
    assert r["total_purchase_value"] == 0.0 and r["median_purchase_value"] is None
    assert r["velocity_24h"] == 0.0


def test_median_interpolates(spark):
    r = _users(spark, [{"purchase_id": i, "purchase_value": v} for i, v in enumerate([1.0, 2.0, 3.0, 10.0])])
    assert r["median_purchase_value"] == 2.5


def test_gaps_across_time_buckets_match_a_plain_ordering(spark):
    # Made-up purchase times spread over many hours, several per hour, with ties.
    import random

    rnd = random.Random(3)
    rows = []
    for i in range(400):
        user = rnd.choice([1000, 1000, 1000, 5, 6])
        t = dt.datetime(2025, 1, 1) + dt.timedelta(seconds=rnd.randrange(0, 5 * 86400, 600))
        rows.append({"purchase_id": i, "user_id": user, "purchase_time": t.strftime("%Y-%m-%d %H:%M:%S")})
    clean = cleaning.clean_purchases(purchases(spark, rows))
    got = {r["purchase_id"]: r["gap_seconds"] for r in users.with_purchase_gaps(clean, bucket_seconds=3600).collect()}
    pdf = clean.toPandas().sort_values(["user_id", "purchase_time", "purchase_id"])
    pdf["gap"] = pdf.groupby("user_id")["purchase_time"].diff().dt.total_seconds()
    for pid, gap in zip(pdf["purchase_id"], pdf["gap"]):
        assert (got[pid] is None and gap != gap) or got[pid] == pytest.approx(gap)


def test_text_columns_match_few_patterns(spark):
    # Patterns dominate the cost of cleaning. Dotted addresses match one and padding none; the others are for plain numbers.
    rows = spark.createDataFrame([("1.2.3.4",), ("  Ads　\n",)], "t string")
    found = rows.select(ip_to_int(F.col("t")).alias("ip"), strip_unicode(F.col("t")).alias("text"))
    assert [tuple(r) for r in found.collect()] == [(16_909_060, "1.2.3.4"), (None, "Ads")]
    plan = found._jdf.queryExecution().analyzed().toString().lower()
    assert plan.count("rlike") + plan.count("regexp_") <= 10
