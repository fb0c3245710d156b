"""Explain stage: fit the chosen forest per dataset and report what drives its scores.

For each dataset the forest is trained on the train split and scored on the test
split. The report holds its F1 and average precision, the top features by impurity
decrease and by mean absolute path attribution over all test rows, the base value that
contributions add up from, and the prediction, probability, label and top contributors of
one true positive, one false positive and one false negative.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.operators import explain, metrics, models
from fraudlens.plans import modeling
from fraudlens.session import stored

TOP_FEATURES = 10
TOP_CONTRIBUTORS = 5

# Forest settings per dataset: the candidates the model comparison selects.
FOREST_SETTINGS = {"purchases": models.PURCHASE_FOREST, "cards": models.CARD_FOREST}

REPORT_SCHEMA = "dataset string, section string, item string, rank int, feature string, value double, contribution double"


def explain_dataset(dataset: str, folded: DataFrame, params: models.ForestParams | None = None) -> DataFrame:
    """Report rows of one dataset (see REPORT_SCHEMA)."""
    spark = folded.sparkSession
    params = params or FOREST_SETTINGS[dataset]
    train = folded.filter(F.col("split") == "train")
    test = folded.filter(F.col("split") == "test")
    chain = models.fit_chain(dataset, train, "forest", params)
    scored = stored(chain.score(test).withColumn("model", F.lit("forest")), "scored")
    nodes = stored(explain.mllib_forest_nodes(spark, chain.model), "forest-nodes")
    base_value = nodes.filter("node = 0").agg(F.avg("value")).first()[0]

    quality = metrics.evaluate(scored, ["model"]).first()
    importances = chain.model.featureImportances.toArray().tolist()
    ranked_imp = sorted(zip(chain.names, importances), key=lambda t: (-t[1], t[0]))[:TOP_FEATURES]
    head = [(dataset, "metric", "f1", None, None, float(quality["f1"]), None),
            (dataset, "metric", "average_precision", None, None, float(quality["average_precision"]), None),
            (dataset, "metric", "base_value", None, None, float(base_value), None)]
    head += [(dataset, "feature_importance", None, i + 1, n, float(v), None) for i, (n, v) in enumerate(ranked_imp)]
    fixed = spark.createDataFrame(head, REPORT_SCHEMA)

    distinct_scored = scored.dropDuplicates(["row_id"])
    picks = metrics.pick_examples(distinct_scored, "model", "row_id")
    rows = chain.prepare(test).dropDuplicates(["row_id"])
    attributions = stored(explain.forest_attributions(rows, nodes, "row_id", chain.names), "attributions")

    mean_abs = attributions.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("v"))
    w = Window.orderBy(F.desc("v"), F.asc("feature"))
    shap_rank = mean_abs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= TOP_FEATURES).select(
        F.lit(dataset).alias("dataset"), F.lit("shap_importance").alias("section"), F.lit(None).cast("string").alias("item"),
        F.col("rank").cast("int"), "feature", F.col("v").alias("value"), F.lit(None).cast("double").alias("contribution"),
    )

    example_info = picks.select(
        F.lit(dataset).alias("dataset"), F.lit("example").alias("section"), F.col("kind").alias("item"),
        F.lit(0).alias("rank"),
        F.explode(F.array(
            F.struct(F.lit("prediction").alias("feature"), F.col("prediction").cast("double").alias("value")),
            F.struct(F.lit("probability").alias("feature"), F.col("probability").alias("value")),
            F.struct(F.lit("actual").alias("feature"), F.col("label").cast("double").alias("value")),
        )).alias("e"),
    ).select("dataset", "section", "item", "rank", "e.feature", "e.value", F.lit(None).cast("double").alias("contribution"))

    top = attributions.join(picks.select("kind", "row_id"), "row_id").withColumn("rank", F.row_number().over(
        Window.partitionBy("kind").orderBy(F.desc(F.abs("contribution")), F.asc("feature"))
    )).filter(F.col("rank") <= TOP_CONTRIBUTORS)
    contributors = top.select(
        F.lit(dataset).alias("dataset"), F.lit("top_contributor").alias("section"), F.col("kind").alias("item"),
        F.col("rank").cast("int"), "feature", "value", "contribution",
    )
    return fixed.unionByName(shap_rank).unionByName(example_info).unionByName(contributors)


def explanation_report(folded: dict[str, DataFrame]) -> DataFrame:
    out = None
    for dataset, df in folded.items():
        part = explain_dataset(dataset, df)
        out = part if out is None else out.unionByName(part)
    return out


def report_document(rows: DataFrame) -> str:
    """The report rows as one nested JSON document per dataset."""
    doc: dict = {}
    for r in rows.orderBy("dataset", "section", "item", "rank").collect():
        d = doc.setdefault(r["dataset"], {"feature_importance": [], "shap_importance": [], "examples": {}})
        if r["section"] == "metric":
            d[r["item"]] = r["value"]
        elif r["section"] == "feature_importance":
            d["feature_importance"].append({"feature": r["feature"], "importance": r["value"]})
        elif r["section"] == "shap_importance":
            d["shap_importance"].append({"feature": r["feature"], "mean_abs_shap": r["value"]})
        elif r["section"] == "example":
            d["examples"].setdefault(r["item"], {"top_contributors": []})[r["feature"]] = r["value"]
        else:
            d["examples"].setdefault(r["item"], {"top_contributors": []})["top_contributors"].append(
                {"feature": r["feature"], "value": r["value"], "shap_value": r["contribution"]}
            )
    return json.dumps(doc, indent=2, sort_keys=True)


def run(spark: SparkSession, processed_dir: str, reports_dir: str) -> DataFrame:
    """Read the processed tables, explain both forests and write the report."""
    from fraudlens.sources.sinks import write_text
    from fraudlens.sources.tables import require_paths

    paths = {
        "enriched_purchases": f"{processed_dir}/enriched_purchases",
        "card_transactions": f"{processed_dir}/card_transactions",
    }
    require_paths(spark, paths)
    rows = modeling.modelling_rows(spark.read.parquet(paths["enriched_purchases"]), spark.read.parquet(paths["card_transactions"]))
    folded = {k: modeling.split_and_fold(v) for k, v in rows.items()}
    report = stored(explanation_report(folded), "explanations")
    write_text(spark, f"{reports_dir}/explanations.json", report_document(report))
    return report
