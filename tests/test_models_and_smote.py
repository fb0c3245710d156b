"""Invariants of the fitted models and of SMOTE on small rows built here."""

from __future__ import annotations

import numpy as np
import pytest

from fraudlens.operators import encoding, explain, resampling


def made_up_rows(spark, n=600, p=4, seed=1):
    """Random features with a planted signal in feature 0 (made up for the test)."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p))
    y = (x[:, 0] + 0.3 * rng.normal(size=n) > 1.0).astype(int)
    rows = [(i, int(y[i]), [float(v) for v in x[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "row_id long, label int, features array<double>"), x, y


def newton(x, y, C=1.0):
    n = len(y)
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    xb = np.hstack([np.ones((n, 1)), x])
    b = np.zeros(xb.shape[1])
    for _ in range(100):
        pr = 1 / (1 + np.exp(-xb @ b))
        g = C * xb.T @ (w * (pr - y))
        g[1:] += b[1:]
        h = C * (xb * (w * pr * (1 - pr))[:, None]).T @ xb
        h[1:, 1:] += np.eye(len(b) - 1)
        step = np.linalg.solve(h, g)
        b -= step
        if np.abs(step).max() < 1e-12:
            break
    return b


def test_scaler_and_imputers(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a"), (None, None)], "x double, c string")
    med = encoding.MedianImputer(["x"]).fit(df)
    assert med.medians["x"] == 2.5
    sc = encoding.StandardScaler(["x"]).fit(df.dropna())
    assert sc.stds["x"] == pytest.approx(3.535534, abs=1e-6)
    assert encoding.ModeImputer(["c"]).fit(df).modes["c"] == "a"
    const = encoding.StandardScaler(["x"]).fit(spark.createDataFrame([(4.0,), (4.0,)], "x double"))
    assert const.stds["x"] == 1.0


def test_unseen_level_gives_no_slot(spark):
    enc = encoding.OneHotEncoder(["c"]).fit(spark.createDataFrame([("a",), ("b",)], "c string"))
    out = spark.createDataFrame([("z",), ("b",)], "c string").select(enc.slots().alias("s"), enc.dense().alias("d"))
    assert [(r["s"], r["d"]) for r in out.collect()] == [([], [0.0, 0.0]), ([1], [0.0, 1.0])]


def card_like(spark, n_major=300, n_minor=12, seed=4):
    """Two made-up classes of 3-dimensional points."""
    rng = np.random.default_rng(seed)
    rows = [(i, 0, [float(v) for v in rng.normal(size=3)]) for i in range(n_major)]
    rows += [(1000 + i, 1, [float(v) for v in rng.normal(loc=3.0, size=3)]) for i in range(n_minor)]
    return spark.createDataFrame(rows, "card_tx_id long, Class int, features array<double>")


def test_smote_balances_and_interpolates_between_neighbours(spark):
    df = card_like(spark)
    out = resampling.smote(df, "Class", "card_tx_id").cache()
    counts = {r[0]: r[1] for r in out.groupBy("Class").count().collect()}
    assert counts == {0: 300, 1: 300}
    minority = np.array([r[0] for r in df.filter("Class = 1").select("features").collect()])
    synth = np.array([r[0] for r in out.filter("synthetic").select("features").collect()])
    # Every synthetic row lies on a segment from a minority row to one of its 5 nearest.
    d = np.linalg.norm(minority[:, None, :] - minority[None, :, :], axis=2)
    np.fill_diagonal(d, np.inf)
    nearest = np.argsort(d, axis=1)[:, :5]
    for s in synth[:50]:
        ok = False
        for i in range(len(minority)):
            for j in nearest[i]:
                seg = minority[j] - minority[i]
                u = float(np.dot(s - minority[i], seg) / np.dot(seg, seg))
                if 0 <= u < 1 and np.allclose(minority[i] + u * seg, s, atol=1e-9):
                    ok = True
        assert ok
    again = resampling.smote(df.repartition(5), "Class", "card_tx_id")
    assert sorted(map(tuple, synth.round(12))) == sorted(
        tuple(np.round(r[0], 12)) for r in again.filter("synthetic").select("features").collect()
    )


def test_smote_neighbours_are_exact(spark):
    df = card_like(spark, n_major=500, n_minor=0, seed=9)
    from fraudlens.operators.sampling import hash_rank

    ranked = hash_rank(df, ["Class"], ["card_tx_id"], "t").cache()
    nn = resampling.nearest_neighbours(ranked, "Class", "card_tx_id", "features", None).toPandas()
    pdf = ranked.toPandas()
    x = np.array(pdf["features"].tolist())
    pos = {r: i for i, r in enumerate(pdf["_rank"])}
    for _, row in nn.iterrows():
        i = pos[row["_rank"]]
        d = np.linalg.norm(x - x[i], axis=1)
        d[i] = np.inf
        assert np.allclose(sorted(d)[:5], [n["dist"] for n in row["_neighbours"]])


def test_smote_needs_six_rows_and_accepts_empty_input(spark):
    with pytest.raises(ValueError):
        resampling.smote(card_like(spark, n_minor=5), "Class", "card_tx_id")
    empty = card_like(spark).limit(0)
    assert resampling.smote(empty, "Class", "card_tx_id").count() == 0
