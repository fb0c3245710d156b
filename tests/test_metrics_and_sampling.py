"""Metrics on hand-made scores, exact-size sampling and the stored-forest explanations."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fraudlens.operators import forest, metrics, sampling
from fraudlens.sources import FOREST_NODES_SCHEMA


def scores(spark, rows):
    return spark.createDataFrame(rows, "model string, id long, label int, probability double, prediction int")


def test_average_precision_ties_form_one_step(spark):
    df = scores(spark, [("m", 1, 0, 0.1, 0), ("m", 2, 0, 0.4, 0), ("m", 3, 1, 0.35, 0), ("m", 4, 1, 0.8, 1)])
    assert metrics.average_precision(df, ["model"]).first()["average_precision"] == pytest.approx(0.833333, abs=1e-6)
    tied = scores(spark, [("m", 1, 1, 0.5, 0), ("m", 2, 0, 0.5, 0), ("m", 3, 1, 0.9, 1)])
    # Step at 0.9: precision 1, recall 1/2; step at 0.5: precision 2/3, recall 1.
    assert metrics.average_precision(tied, ["model"]).first()[1] == pytest.approx(0.5 + 0.5 * 2 / 3)


def test_average_precision_without_positives_is_zero(spark):
    df = scores(spark, [("m", 1, 0, 0.3, 0)])
    assert metrics.average_precision(df, ["model"]).first()[1] == 0.0


@pytest.mark.parametrize(
    "fp,fn,tp,f1",
    [(3823, 337, 787, 0.2745029647715382), (1, 502, 622, 0.7120778477389811),
     (269, 2, 19, 0.12297734627831715), (4, 5, 16, 0.7804878048780488), (0, 0, 0, 0.0)],
)
def test_f1_from_counts(spark, fp, fn, tp, f1):
    df = spark.createDataFrame([(fp, fn, tp)], "fp long, fn long, tp long")
    assert df.select(metrics.f1_column()).first()[0] == pytest.approx(f1, rel=1e-12)


def test_pick_examples_fallbacks(spark):
    df = scores(spark, [("m", 5, 1, 0.9, 1), ("m", 3, 0, 0.2, 0), ("m", 4, 0, 0.4, 0), ("m", 9, 1, 0.7, 1)])
    picks = {r["kind"]: r["id"] for r in metrics.pick_examples(df, "model", "id").collect()}
    # No false positive: the highest-scored negative; no false negative: the lowest-scored positive.
    assert picks == {"true_positive": 5, "false_positive": 4, "false_negative": 9}


def test_explanation_sample_keeps_picks_and_size(spark):
    ids = spark.range(10_000).select(F.lit("m").alias("model"), F.col("id"))
    picks = spark.createDataFrame([("m", 7), ("m", 9_999)], "model string, id long")
    out = metrics.explanation_sample(ids, picks, "model", "id", size=4_000)
    got = {r["id"] for r in out.collect()}
    assert len(got) == out.count() == 4_000 and {7, 9_999} <= got
    small = metrics.explanation_sample(ids.filter("id < 100"), picks.filter("id = 7"), "model", "id", size=4_000)
    assert small.count() == 100


def test_largest_remainder_matches_published_supports():
    capped = sampling.largest_remainder({1: 14_151, 0: 151_112 - 14_151}, 60_000)
    assert capped == {1: 5_619, 0: 54_381}
    test = sampling.largest_remainder(capped, 12_000)
    assert test == {1: 1_124, 0: 10_876}
    cards = sampling.largest_remainder(sampling.largest_remainder({1: 492, 0: 284_807 - 492}, 60_000), 12_000)
    assert cards == {1: 21, 0: 11_979}


def test_capped_sample_is_exact_and_independent_of_partitioning(spark):
    df = spark.range(20_000).select(F.col("id"), (F.col("id") % 3).alias("v"))
    a = {r[0] for r in sampling.capped_sample(df, 5_000, "id").collect()}
    b = {r[0] for r in sampling.capped_sample(df.repartition(13), 5_000, "id").collect()}
    assert len(a) == 5_000 and a == b
    assert sampling.capped_sample(df, 50_000, "id").count() == 20_000


def test_rows_without_ids_are_ranked_in_many_buckets_and_in_the_same_order(spark):
    df = spark.range(20_000).select(F.when(F.col("id") % 4 == 0, F.col("id")).alias("id"), F.col("id").alias("v"), F.lit(0).alias("label"))
    buckets = sampling._hashed(df, ["id"], "s", sampling.BUCKET_BITS).groupBy("_b").count()
    assert buckets.agg(F.max("count")).first()[0] < 50
    h = F.xxhash64(F.lit("s"), "id")
    order = Window.orderBy(F.shiftrightunsigned(h, 1), h, "id", F.xxhash64("id", "v", "label"))
    expected = {r.v: r.n - 1 for r in df.withColumn("n", F.row_number().over(order)).collect()}
    assert {r.v: r._rank for r in sampling.hash_rank(df, ["label"], ["id"], "s").collect()} == expected


def test_split_and_folds_are_exact_and_complete(spark):
    df = spark.range(10_001).select(F.col("id"), (F.col("id") % 10 == 0).cast("int").alias("label"))
    split = sampling.stratified_split(df, "label", "id")
    counts = {(r[0], r[1]): r[2] for r in split.groupBy("label", "split").count().collect()}
    assert counts[(1, "test")] + counts[(0, "test")] == 2_001
    assert split.count() == 10_001 and split.select("id").distinct().count() == 10_001
    folds = sampling.stratified_folds(split.filter("split = 'train'"), "label", "id")
    sizes = folds.groupBy("label", "fold").count().collect()
    for label in (0, 1):
        s = [r[2] for r in sizes if r[0] == label]
        assert len(s) == 5 and max(s) - min(s) <= 1
    ordered = [r[0] for r in folds.filter("label = 0").orderBy("id").limit(10).collect()]
    assert ordered != sorted(ordered) or len(set(ordered)) > 1


def fixed_forest(spark):
    rows = [
        (0, 0, "time_since_signup_hours", 0.01, 1, 2, 0.5, 100.0, 0.5),
        (0, 1, None, None, None, None, 1.0, 40.0, 0.0),
        (0, 2, "purchase_value", 50.0, 3, 4, 0.25, 60.0, 0.375),
        (0, 3, None, None, None, None, 0.125, 30.0, 0.21875),
        (0, 4, None, None, None, None, 0.5, 30.0, 0.5),
        (1, 0, "age", 40.0, 1, 2, 0.5, 100.0, 0.5),
        (1, 1, None, None, None, None, 0.75, 50.0, 0.375),
        (1, 2, None, None, None, None, 0.25, 50.0, 0.375),
    ]
    return spark.createDataFrame(rows, FOREST_NODES_SCHEMA)


def test_worked_attribution_example(spark):
    f = forest.Forest.from_nodes(fixed_forest(spark))
    rows = spark.createDataFrame([(1, 100.0, 80.0, 30.0, 12.0)],
                                 "purchase_id long, time_since_signup_hours double, purchase_value double, age double, hour_of_day double")
    wide = forest.attributions_wide(rows, f).first()
    assert f.base_value() == 0.5
    assert wide["probability"] == pytest.approx(0.625)
    assert (wide["c__time_since_signup_hours"], wide["c__purchase_value"], wide["c__age"], wide["c__hour_of_day"]) == \
        pytest.approx((-0.125, 0.125, 0.125, 0.0))
    steps = forest.force_steps(forest.attributions_wide(rows, f), f.base_value()).orderBy("step").collect()
    assert steps[-1]["end"] == pytest.approx(0.625) and steps[0]["start"] == 0.5


def test_gini_importance_normalises_per_tree(spark):
    ranks = {r["feature"]: r["importance"] for r in forest.gini_importance(fixed_forest(spark)).collect()}
    assert sum(ranks.values()) == pytest.approx(1.0)
    assert ranks["hour_of_day"] == 0.0
    # Tree 1 has one split: age takes its whole share.
    assert ranks["age"] == pytest.approx(0.5)


def test_two_pass_quantiles_match_sorting(spark):
    import random

    from fraudlens.operators.quantiles import exact_quantiles, exact_quantiles_local

    rnd = random.Random(5)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 997), ("d", 4000)):
        for _ in range(n):
            x = rnd.choice([0.0, 2.777e-4, -3.5, rnd.uniform(-1e4, 1e4), rnd.gauss(1000, 5)])
            rows.append((g, x))
    rows.append(("e", None))
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "x", probs).collect()}
    assert got["e"]["q2"] is None
    for g in "abcd":
        values = [x for gg, x in rows if gg == g]
        for i, p in enumerate(probs):
            assert got[g][f"q{i}"] == pytest.approx(exact_quantiles_local(values, p), rel=1e-12, abs=1e-12)


def test_malformed_nodes_end_the_path(spark):
    rows = [
        (0, 0, "age", 40.0, 1, 2, 0.5, 100.0, 0.5),
        (0, 1, "purchase_value", None, 3, 4, 0.75, 50.0, 0.3),
        (0, 2, "hour_of_day", 12.0, 5, 9, 0.25, 50.0, 0.3),
        (0, 3, None, None, None, None, 0.9, 20.0, 0.1),
        (0, 4, None, None, None, None, 0.6, 30.0, 0.4),
        (0, 5, None, None, None, None, 0.1, 10.0, 0.1),
    ]
    f = forest.Forest.from_nodes(spark.createDataFrame(rows, FOREST_NODES_SCHEMA))
    data = spark.createDataFrame(
        [(1, 1.0, 10.0, 30.0, 3.0), (2, 1.0, 10.0, 50.0, 3.0)],
        "purchase_id long, time_since_signup_hours double, purchase_value double, age double, hour_of_day double",
    )
    got = {r["purchase_id"]: r["probability"] for r in forest.forest_scores(data, f).collect()}
    # Row 1: age <= 40, then a missing threshold sends it right (node 4). Row 2: node 2
    # names a child (9) that does not exist, so node 2 is a leaf.
    assert got == {1: pytest.approx(0.6), 2: pytest.approx(0.25)}


def test_a_large_forest_is_walked_to_the_same_results(spark):
    """A made-up forest of over 20,000 nodes: full trees of depth 10 splitting at node-dependent places."""
    def tree(t):
        for n in range(2047):
            inner = n < 1023
            yield (t, n, forest.FOREST_FEATURES[(n + t) % 4] if inner else None, float((n * 37 + t) % 100) if inner else None,
                   2 * n + 1 if inner else None, 2 * n + 2 if inner else None, ((n * 31 + t) % 97) / 97, 1.0, 0.0)

    nodes = spark.createDataFrame([r for t in range(11) for r in tree(t)], FOREST_NODES_SCHEMA)
    rows = spark.range(60).select(
        F.col("id").alias("purchase_id"), *[(F.col("id") * k % 100).cast("double").alias(f) for k, f in zip((7, 13, 29, 41), forest.FOREST_FEATURES)])
    large = forest.Forest.from_nodes(nodes)
    assert isinstance(large, forest.LargeForest)
    got = forest.attributions_wide(rows, large).orderBy("purchase_id").toPandas()
    credits = got[[f"c__{f}" for f in forest.FOREST_FEATURES]].sum(axis=1)
    assert abs(large.base_value() + credits - got["probability"]).max() < 1e-12
    few = nodes.filter("tree < 2")
    compiled = forest.attributions_wide(rows, forest.Forest.from_nodes(few)).orderBy("purchase_id").toPandas()
    walked = forest.attributions_wide(rows, forest.LargeForest(few)).orderBy("purchase_id").toPandas()
    assert abs(compiled - walked).max().max() < 1e-12


def test_trees_broadcast_in_groups_add_up(spark):
    from fraudlens.operators.explain import path_credits

    nodes = spark.createDataFrame(
        [(t, n, 0 if n == 0 else None, float(t), 1 if n == 0 else None, 2 if n == 0 else None, v) for t in range(5) for n, v in enumerate((0.5, 0.0, 1.0))],
        "tree int, node int, feature_index int, threshold double, left_child int, right_child int, value double")
    rows = spark.createDataFrame([(i, [float(i)]) for i in range(6)], "id int, features array<double>")
    found = {r["id"]: r for r in path_credits(rows, nodes, broadcast_nodes=6).collect()}
    assert [round(found[i]["probability"], 9) for i in range(6)] == [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
    assert all(abs(0.5 + r["credits"][0] - r["probability"]) < 1e-12 for r in found.values())


def test_score_buckets_keep_the_order_and_split_crowded_ends(spark):
    scores = sorted([0.0, 1e-12, 1e-6, 1.1e-6, 1e-3, 0.25, 0.5, 0.500001, 0.75, 0.999, 1 - 1e-6, 1 - 1e-9, 1.0])
    df = spark.createDataFrame([(x,) for x in scores], "s double")
    buckets = [r[1] for r in df.select("s", metrics.score_bucket(F.col("s"))).orderBy("s").collect()]
    assert buckets == sorted(buckets) and len(set(buckets)) >= len(scores) - 1
