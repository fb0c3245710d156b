"""Laws of the approximate queries: bounded error against the exact answers."""

from __future__ import annotations

import bisect

from fraudlens import queries
from fraudlens.operators import users


def test_approx_distinct_counts(spark, odd):
    j = queries.approx_user_distinct_devices(spark, odd).join(queries.user_distinct_counts(spark, odd), "user_id")
    rows = j.collect()
    assert len(rows) == queries.user_distinct_counts(spark, odd).count()
    for approx, exact in (("approx_unique_devices", "unique_devices"), ("approx_unique_browsers", "unique_browsers")):
        small = [r for r in rows if r[exact] <= 10]
        assert all(abs(r[approx] - r[exact]) <= 1 for r in small)
        close = sum(abs(r[approx] - r[exact]) <= 0.15 * r[exact] for r in rows)
        assert close >= 0.99 * len(rows)


def test_distinct_sketches_start_small(spark):
    rows = [(1, "a", ""), (1, "b", None), (1, "b", "x"), (2, None, None), *[(3, f"d{i}", "y") for i in range(300)]]
    found = users.approx_user_distinct_counts(spark.createDataFrame(rows, "user_id long, device_id string, browser string"))
    # A register table for every user would be shuffled as more than a thousand columns.
    assert "more fields" not in found._jdf.queryExecution().executedPlan().toString()
    got = {r[0]: (r[1], r[2]) for r in found.collect()}
    assert got[1] == (2, 2) and got[2] == (0, 0) and abs(got[3][0] - 300) <= 15 and got[3][1] == 1


def _rank_ok(values: list[float], got: float, p: float) -> bool:
    n = len(values)
    lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
    target = p * n
    return got in values[lo:hi] and (lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1)


def test_approx_median_rank(spark, sf001):
    enriched = queries.enrich_with_country(spark, sf001)
    for r in queries.approx_median_signup_hours_by_class(spark, sf001).collect():
        values = sorted(x[0] for x in enriched.filter(f"class = {r['class']} AND time_since_signup_hours IS NOT NULL")
                        .select("time_since_signup_hours").collect())
        assert _rank_ok(values, r["median_hours"], 0.5)


def test_approx_box_quartile_ranks(spark, sf001):
    from fraudlens.sources import read_table

    cards = read_table(spark, sf001, "card_transactions")
    exact = {r["Class"]: r for r in queries.box_stats_by_class(spark, sf001).collect()}
    for r in queries.approx_box_stats_by_class(spark, sf001).collect():
        values = sorted(x[0] for x in cards.filter(f"Class = {r['Class']} AND Amount IS NOT NULL AND NOT isnan(Amount)")
                        .select("Amount").collect())
        assert r["rows"] == exact[r["Class"]]["rows"] == len(values)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(values, r[name], p)


def test_sampled_density_integrates_to_one(spark, sf001):
    rows = queries.sampled_density_by_class(spark, sf001).collect()
    for cls in {r["class"] for r in rows}:
        pts = sorted((r["point"], r["x"], r["density"]) for r in rows if r["class"] == cls)
        assert [p[0] for p in pts] == list(range(200))
        area = sum((b[1] - a[1]) * (a[2] + b[2]) / 2 for a, b in zip(pts, pts[1:]))
        assert abs(area - 1.0) < 0.02


def test_approx_smote_balances_within_classes(spark, sf001):
    import numpy as np

    out = queries.approx_smote(spark, sf001).cache()
    counts = {r[0]: r[1] for r in out.groupBy("Class").count().collect()}
    assert len(set(counts.values())) == 1
    originals = out.filter("NOT synthetic")
    assert originals.count() == queries.card_training_set(spark, sf001).count()
    for cls in counts:
        base = np.array([r[0] for r in originals.filter(f"Class = {cls}").select("features").collect()])
        synth = np.array([r[0] for r in out.filter(f"synthetic AND Class = {cls}").select("features").collect()])
        if len(synth):
            assert (synth >= base.min(axis=0) - 1e-9).all() and (synth <= base.max(axis=0) + 1e-9).all()
