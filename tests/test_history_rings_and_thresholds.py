"""Purchase history, account rings, alert thresholds and later-month tests on small and regular rows."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fraudlens import queries
from fraudlens.functions import ip_to_int
from fraudlens.operators import cleaning, rings, thresholds, users
from fraudlens.sources import read_table
from fraudlens.sql import oracle
from tests.helpers import assert_same, duck
from tests.test_edge_cases import purchases


@pytest.mark.parametrize("name", ["tune_alert_threshold"])
def test_queries_match_their_statement_on_regular_tables(spark, sf001, name):
    assert_same(getattr(queries, name)(spark, sf001), duck(sf001), oracle(name))


def timed_purchases(spark):
    """Users 1 to 4 share a device and an address; exact days, repeats and missing values among them."""
    day, rows = 86_400, []
    for i in range(120):
        at = (i * 37 % 40) * day // 4 + (i % 3 == 0)
        rows.append((i, None if i % 29 == 5 else i % 4 + 1, None if i % 17 == 3 else at, None if i % 7 == 2 else float(i), None if i % 11 == 4 else f"d{i % 2}", None if i % 13 == 6 else i % 3))
    made = spark.createDataFrame(rows, "purchase_id long, user_id long, at long, purchase_value double, device_id string, ip_int long")
    return made.withColumn("purchase_time", F.timestamp_seconds("at")), rows


def brute_history(rows):
    out = {}
    for i, user, at, _, device, ip in rows:
        def earlier(column, value, at=at):
            return [r for r in rows if value is not None and r[column] == value and r[2] is not None and r[2] < at]
        found = [None] * 7
        if at is not None and user is not None:
            mine = earlier(1, user)
            values = [r[3] for r in mine if r[3] is not None]
            found[:3] = len(mine), sum(values) / len(values) if values else None, sum(r[2] > at - 86_400 for r in mine)
            for k, (column, value) in enumerate(((4, device), (5, ip))):
                if value is not None:
                    same = earlier(column, value)
                    found[3 + 2 * k:5 + 2 * k] = len({r[1] for r in same} - {user}), sum(r[2] > at - 86_400 for r in same)
        out[i] = found
    return out


def brute_rings(rows):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for r in rows:
        for kind in ("device_id", "ip_int"):
            if r[kind] is not None:
                parent[root((kind, r[kind]))] = root(("user", r["user_id"]))
    members = defaultdict(list)
    for r in rows:
        members[root(("user", r["user_id"]))].append(r)
    out = set()
    for group in members.values():
        people = {r["user_id"] for r in group}
        if len(people) > 1:
            seen = [len({r[c] for r in group} - {None}) for c in ("device_id", "ip_int", "purchase_id")]
            out.add((min(people), len(people), *seen, len({r["purchase_id"] for r in group if r["class"] == 1})))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rings_equal_union_find(spark, data_root, folder):
    raw = read_table(spark, f"{data_root}/{folder}", "purchases")
    rows = cleaning.clean_purchases(raw).withColumn("ip_int", ip_to_int(F.col("ip_address"))).collect()
    got = [tuple(r) for r in queries.fraud_rings(spark, f"{data_root}/{folder}").collect()]
    assert len(got) == len(set(got)) and set(got) == brute_rings(rows)


def test_long_chains_and_a_common_device_form_one_ring_each(spark):
    # Users 0..699 are chained device by device in a shuffled order; 2000..2999 share one device.
    order = [i * 389 % 700 for i in range(700)]
    chain = [(order[i + k], f"d{i}", None) for i in range(699) for k in (0, 1)]
    crowd = [(u, "common", u) for u in range(2000, 3000)]
    rows = spark.createDataFrame([*chain, *crowd, (5000, None, None), (5001, None, None)], "user_id long, device_id string, ip_int long")
    found = {r["user_id"]: r["ring_id"] for r in rings.ring_members(rows).collect()}
    assert found == {**{u: 0 for u in range(700)}, **{u: 2000 for u in range(2000, 3000)}}
    assert rings.ring_members(rows.filter("false")).count() == 0


def test_threshold_ties_take_the_highest_and_zero_alerts_on_all(spark):
    rows = [("a", 0, 0.2, 50.0), ("a", 1, 0.2, 10.0), ("a", 1, 0.9, 5.0), ("b", 1, 0.4, 99.0), ("b", 1, 0.4, 1.0)]
    scored = spark.createDataFrame(rows, "model string, label int, probability double, amount double")
    best = {r["model"]: (r["threshold"], r["tuning_cost"]) for r in thresholds.best_thresholds(scored, 10.0).collect()}
    assert best == {"a": (0.2, 10.0), "b": (0.0, 0.0)}


def test_gaps_before_1970_and_untimed_rows(spark):
    raw = purchases(spark, [
        {"purchase_id": 1, "purchase_time": "1969-11-01 00:00:00"}, {"purchase_id": 2, "purchase_time": "1969-12-01 12:00:00"},
        *[{"purchase_id": i, "purchase_time": None} for i in range(3, 40)], {"purchase_id": 50, "purchase_time": "1970-01-01 00:00:00"},
    ])
    gaps = {r["purchase_id"]: r["gap_seconds"] for r in users.with_purchase_gaps(cleaning.clean_purchases(raw)).collect()}
    assert gaps == {1: None, 2: 2_635_200.0, 50: 30.5 * 86_400, **{i: None for i in range(3, 40)}}
