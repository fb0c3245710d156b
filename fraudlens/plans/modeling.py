"""Train-and-evaluate stage: training sets to the model comparison report.

For each dataset the training set is capped to the row budget with exact class
proportions, split 80/20 with exact per-class test counts, and the train rows are put
in five class-balanced folds. The capped, labelled table is stored in the shared folder
once; every fit after that reads it.

Logistic regression is cross-validated and then fitted on the train split. The forest
settings are chosen by mean cross-validated average precision over the candidates, on
the train split only, and the winner is refitted on it. Both are scored on the test
split.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import metrics, models, sampling, training
from fraudlens.session import stored

MAX_ROWS = 60_000

def modelling_rows(purchases_enriched: DataFrame | None = None, cards: DataFrame | None = None) -> dict[str, DataFrame]:
    """Training sets with ``row_id`` and ``label`` columns, keyed by dataset."""
    out = {}
    if purchases_enriched is not None:
        p = training.purchase_training_set(purchases_enriched)
        out["purchases"] = p.withColumn("row_id", F.col("purchase_id")).withColumn("label", F.col("class"))
    if cards is not None:
        c = training.card_training_set(cards)
        out["cards"] = c.withColumn("row_id", F.col("card_tx_id")).withColumn("label", F.col("Class"))
    return out


def capped(rows: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """At most ``max_rows`` rows in class proportion, stored in the shared folder.

    Stored before and after, so no count repeats the work behind the training set.
    """
    return stored(sampling.stratified_downsample(stored(rows, "training-set"), "label", "row_id", max_rows), "capped")


def split_and_fold(rows: DataFrame, max_rows: int = MAX_ROWS, k: int = 5) -> DataFrame:
    """Cap, split and fold one training set; stored in the shared folder.

    Adds ``split`` ('train' or 'test') and ``fold`` (0..k-1 for train rows, null for test).
    """
    split = sampling.stratified_split(capped(rows, max_rows), "label", "row_id")
    train = sampling.stratified_folds(split.filter(F.col("split") == "train"), "label", "row_id", k)
    test = split.filter(F.col("split") == "test").withColumn("fold", F.lit(None).cast("int"))
    return stored(train.unionByName(test), "folded")


METRICS = ["tn", "fp", "fn", "tp", "positive_support", "negative_support", "f1", "average_precision"]


def cross_validated(folded: dict[str, DataFrame], settings: list[models.Setting]) -> dict[models.Setting, Row]:
    """Mean and deviation over the folds of each setting, all fitted in one pool."""
    keys = ["dataset", "model", "params"]
    found = {tuple(r[k] for k in keys): r for r in metrics.cv_summary(models.cross_validate(settings, folded), keys).collect()}
    return {s: found[s.dataset, s.model, s.describe()] for s in settings}


def forest_settings(folded: dict[str, DataFrame], candidates: tuple[models.ForestParams, ...]) -> list[models.Setting]:
    """Every candidate forest of every dataset, the largest training sets first."""
    return [models.Setting(d, "forest", p) for d in sorted(folded, reverse=True) for p in candidates]


def best_forests(summary: dict[models.Setting, Row]) -> dict[str, models.Setting]:
    """Per dataset the forest of highest mean average precision, the first on a tie."""
    best: dict[str, models.Setting] = {}
    for s, r in summary.items():
        if s.model == "forest" and (s.dataset not in best or r["ap_mean"] > summary[best[s.dataset]]["ap_mean"]):
            best[s.dataset] = s
    return best


SELECTED_SCHEMA = "dataset string, n_trees int, max_depth int, min_leaf int, cv_ap_mean double"


def select_forest(folded: dict[str, DataFrame],
                  candidates: tuple[models.ForestParams, ...] = models.FOREST_CANDIDATES) -> tuple[DataFrame, DataFrame]:
    """The forest settings of highest mean cross-validated average precision per dataset, and the
    test metrics of each chosen forest, refitted on the whole train split."""
    summary = cross_validated(folded, forest_settings(folded, candidates))
    best = best_forests(summary)
    rows = [(d, s.params.n_trees, s.params.max_depth, s.params.min_leaf, float(summary[s]["ap_mean"])) for d, s in best.items()]
    chosen = next(iter(folded.values())).sparkSession.createDataFrame(rows, SELECTED_SCHEMA)
    return chosen, models.fit_and_evaluate(folded, [(s, None) for s in best.values()])


COMPARISON_SCHEMA = (
    "dataset string, model string, tn long, fp long, fn long, tp long, positive_support long, "
    "negative_support long, f1 double, average_precision double, f1_mean double, f1_std double, "
    "ap_mean double, ap_std double, params string"
)


def model_comparison(folded: dict[str, DataFrame],
                     candidates: tuple[models.ForestParams, ...] = models.FOREST_CANDIDATES) -> DataFrame:
    """Holdout metrics, CV summary and settings of both models for each dataset.

    All candidates are cross-validated side by side; then the logistic regression and the best
    forest of each dataset are refitted on its whole train split and scored on the test split.
    """
    linear = [models.Setting(d, "logreg") for d in folded]
    summary = cross_validated(folded, forest_settings(folded, candidates) + linear)
    chosen = [*best_forests(summary).values(), *linear]
    held = {(r["dataset"], r["model"]): r for r in models.fit_and_evaluate(folded, [(s, None) for s in chosen]).collect()}
    rows = [
        (s.dataset, s.model, *[held[s.dataset, s.model][m] for m in METRICS],
         *[summary[s][c] for c in ("f1_mean", "f1_std", "ap_mean", "ap_std")], s.describe())
        for s in chosen
    ]
    return next(iter(folded.values())).sparkSession.createDataFrame(rows, COMPARISON_SCHEMA)


def metrics_document(comparison: DataFrame) -> str:
    """The comparison as one nested JSON document: dataset -> model -> sections."""
    doc: dict = {}
    for r in comparison.collect():
        doc.setdefault(r["dataset"], {})[r["model"]] = {
            "test": {
                "f1": r["f1"],
                "average_precision": r["average_precision"],
                "confusion_matrix": [[r["tn"], r["fp"]], [r["fn"], r["tp"]]],
                "positive_support": r["positive_support"],
                "negative_support": r["negative_support"],
            },
            "cross_validation": {
                "f1_mean": r["f1_mean"], "f1_std": r["f1_std"],
                "average_precision_mean": r["ap_mean"], "average_precision_std": r["ap_std"],
            },
            "best_params": r["params"],
        }
    return json.dumps(doc, indent=2, sort_keys=True)


def run(spark: SparkSession, processed_dir: str, reports_dir: str) -> DataFrame:
    """Read the processed tables, compare the models and write the metrics report.

    Fails when a processed table is absent. The report replaces any earlier one.
    """
    from fraudlens.sources.tables import require_paths
    from fraudlens.sources.sinks import write_text

    paths = {
        "enriched_purchases": f"{processed_dir}/enriched_purchases",
        "card_transactions": f"{processed_dir}/card_transactions",
    }
    require_paths(spark, paths)
    rows = modelling_rows(spark.read.parquet(paths["enriched_purchases"]), spark.read.parquet(paths["card_transactions"]))
    folded = {k: split_and_fold(v) for k, v in rows.items()}
    comparison = model_comparison(folded)
    write_text(spark, f"{reports_dir}/model_metrics.json", metrics_document(comparison))
    return comparison
