"""Physical plans: no nested-loop joins, pruned scans, no Python in the data jobs."""

from __future__ import annotations

import pytest

from fraudlens import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["enrich_with_country", "top_countries_by_fraud_rate", "user_features", "forest_scores",
     "tree_attributions", "average_precision", "stratified_split", "density_by_class"],
)
def test_no_nested_loop_join_and_no_python(spark, sf001, name):
    p = plan(getattr(queries, name)(spark, sf001))
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p
    assert not any(node in p for node in PYTHON_NODES)


def test_enrichment_shuffles_purchases_once(spark, sf001):
    df = queries.enrich_with_country(spark, sf001)
    df.explain("formatted")
    p = plan(df)
    assert "BroadcastHashJoin" in p
    # The de-duplication is the only exchange on the purchase side.
    main = p.split("BroadcastExchange")[0]
    assert main.count("Exchange hashpartitioning") <= 1


def test_card_amount_scan_reads_two_columns(spark, sf001):
    p = queries.box_stats_by_class(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<Amount:double,Class:int>" in p or "struct<Amount:double,Class:int>" in p
