"""Scoring and explaining a fitted random forest stored as a node table.

A node table has one row per (tree, node): the split feature and threshold (go left
when ``feature <= threshold``), the two children, the node's class-1 value, its
training weight and its Gini impurity; leaves have no feature. A node lacking a
feature or a child (or whose child is not in its tree) is treated as a leaf, and a
missing threshold sends rows right. The table is a fitted model. A small one is
collected to the driver and compiled into column expressions: each tree becomes one nested
``CASE`` that Spark evaluates inside whole-stage code generation, with no Python per row
and no join of rows with nodes. A larger one is walked in Arrow batches, with the same results.

Attributions follow the decision path: each step from a node to the child taken
credits ``value(child) - value(node)`` to the node's split feature; a feature's
contribution is the sum of its credits, averaged over trees. The steps telescope, so
the mean root value plus all contributions equals the forest probability.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.operators.explain import path_credits

# Features of the stored purchase forest, in report order.
FOREST_FEATURES = ["time_since_signup_hours", "purchase_value", "age", "hour_of_day"]

# Node tables above this size are walked in batches; expressions of that size compile slowly.
MAX_EXPRESSION_NODES = 20_000


@dataclass(frozen=True)
class Node:
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    value: float


def _double(v: float | None) -> str:
    """A Spark SQL double literal (NULL for a missing value)."""
    return "CAST(NULL AS DOUBLE)" if v is None else f"{float(v)!r}D"


class Forest:
    """A forest compiled from a node table into Spark column expressions.

    Each tree becomes one nested ``CASE`` giving the id of the leaf a row reaches. A
    leaf's value and the path credits of each feature on the way to it are constants
    of the fitted tree, so they are looked up in literal arrays indexed by leaf id.
    """

    def __init__(self, trees: dict[int, dict[int, Node]]):
        self.trees = dict(sorted(trees.items()))
        self._paths = {t: self._leaf_paths(nodes) for t, nodes in self.trees.items()}

    @classmethod
    def from_nodes(cls, nodes: DataFrame, max_nodes: int = MAX_EXPRESSION_NODES) -> "Forest | LargeForest":
        distinct = nodes.select("tree", "node", "feature", "threshold", "left_child", "right_child", "value").distinct()
        rows = distinct.limit(max_nodes + 1).collect()
        if len(rows) > max_nodes:
            return LargeForest(distinct)
        trees: dict[int, dict[int, Node]] = {}
        for r in rows:
            trees.setdefault(r["tree"], {})[r["node"]] = Node(
                r["feature"], r["threshold"], r["left_child"], r["right_child"], r["value"]
            )
        return cls(trees)

    @property
    def n_trees(self) -> int:
        return len(self.trees)

    @staticmethod
    def _is_leaf(node: Node, tree: dict[int, Node]) -> bool:
        """A node without a feature or without both children (in its tree) ends the path.

        A split whose threshold is missing sends every row right: the comparison is
        unknown, so the "go left" test is not met.
        """
        return node.feature is None or node.left not in tree or node.right not in tree

    def _leaf_paths(self, tree: dict[int, Node]) -> dict[int, dict[str, float]]:
        """Per leaf id, the summed path credits of each split feature."""
        out: dict[int, dict[str, float]] = {}
        stack = [(0, {})]
        while stack:
            node_id, credits = stack.pop()
            node = tree[node_id]
            if self._is_leaf(node, tree):
                out[node_id] = credits
                continue
            for child_id in (node.left, node.right):
                c = dict(credits)
                c[node.feature] = c.get(node.feature, 0.0) + tree[child_id].value - node.value
                stack.append((child_id, c))
        return out

    def _leaf_sql(self, tree: dict[int, Node], node_id: int) -> str:
        node = tree[node_id]
        if self._is_leaf(node, tree):
            return str(node_id)
        return (
            f"CASE WHEN CAST(`{node.feature}` AS DOUBLE) <= {_double(node.threshold)} "
            f"THEN {self._leaf_sql(tree, node.left)} ELSE {self._leaf_sql(tree, node.right)} END"
        )

    def leaf_columns(self) -> dict[str, Column]:
        """One column per tree: the id of the leaf reached."""
        return {f"_leaf_{t}": F.expr(self._leaf_sql(nodes, 0)) for t, nodes in self.trees.items()}

    def _lookup_sql(self, tree: int, per_leaf: dict[int, float]) -> str:
        size = max(self.trees[tree]) + 1
        table = ", ".join(_double(per_leaf.get(i, 0.0)) for i in range(size))
        return f"element_at(array({table}), `_leaf_{tree}` + 1)"

    def _mean(self, parts: list[str]) -> Column:
        return F.expr(f"({' + '.join(parts)}) / {_double(self.n_trees)}")

    def probability(self) -> Column:
        """Mean over trees of the reached leaf's value (needs ``leaf_columns``)."""
        return self._mean(
            [self._lookup_sql(t, {i: n.value for i, n in nodes.items()}) for t, nodes in self.trees.items()]
        )

    def contribution(self, feature: str) -> Column:
        """Mean over trees of the path credits of ``feature`` (needs ``leaf_columns``)."""
        return self._mean(
            [self._lookup_sql(t, {leaf: c.get(feature, 0.0) for leaf, c in self._paths[t].items()}) for t in self.trees]
        )

    def scored(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``probability``."""
        return rows.withColumns(self.leaf_columns()).select(*rows.columns, self.probability().alias("probability"))

    def attributed(self, rows: DataFrame, features: list[str]) -> DataFrame:
        """Add ``c__<feature>`` for each feature, and ``probability``."""
        return rows.withColumns(self.leaf_columns()).select(
            *rows.columns, *[self.contribution(f).alias(f"c__{f}") for f in features], self.probability().alias("probability"))

    def base_value(self) -> float:
        return sum(t[0].value for t in self.trees.values()) / self.n_trees


class LargeForest:
    """A forest of any size, walked by batches of rows; used like ``Forest``."""

    def __init__(self, nodes: DataFrame):
        self.nodes = nodes

    def attributed(self, rows: DataFrame, features: list[str]) -> DataFrame:
        # Split features are columns of the rows, so there are few.
        split_on = [r[0] for r in self.nodes.select("feature").filter("feature is not null").distinct().collect()]
        places = {f: i for i, f in enumerate(dict.fromkeys([*features, *sorted(split_on)]))}
        index = F.create_map(*[F.lit(x) for pair in places.items() for x in pair])[F.col("feature")]
        found = path_credits(
            rows.withColumn("_x", F.array(*[F.col(f).cast("double") for f in places])),
            self.nodes.withColumn("feature_index", F.when(F.col("feature").isNotNull(), index)), "_x")
        return found.select(*rows.columns, *[F.col("credits")[places[f]].alias(f"c__{f}") for f in features], "probability")

    def scored(self, rows: DataFrame) -> DataFrame:
        return self.attributed(rows, []).select(*rows.columns, "probability")

    def base_value(self) -> float:
        return self.nodes.filter("node = 0").agg(F.avg("value")).first()[0]


def scoring_rows(clean: DataFrame, id_col: str = "purchase_id", features: list[str] = FOREST_FEATURES) -> DataFrame:
    """One row per id having all features; disagreeing copies resolve to the lowest
    feature tuple."""
    complete = clean.dropna(subset=features)
    best = F.min(F.struct(*[F.col(f).cast("double").alias(f) for f in features])).alias("_f")
    return complete.groupBy(id_col).agg(best).select(id_col, *[F.col(f"_f.{f}").alias(f) for f in features])


def forest_scores(rows: DataFrame, forest: Forest | LargeForest, id_col: str = "purchase_id") -> DataFrame:
    return forest.scored(rows).select(
        id_col, "probability", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("int").alias("prediction")
    )


def attributions_wide(rows: DataFrame, forest: Forest | LargeForest, id_col: str = "purchase_id",
                      features: list[str] = FOREST_FEATURES) -> DataFrame:
    """One row per id: feature values, contributions and the probability."""
    return forest.attributed(rows.select(id_col, *features), features)


def attributions_long(wide: DataFrame, id_col: str = "purchase_id", features: list[str] = FOREST_FEATURES) -> DataFrame:
    """(id, feature, value, contribution) rows from the wide form."""
    items = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), F.col(f"c__{f}").alias("contribution"))
            for f in features
        ]
    )
    return wide.select(id_col, F.inline(items))


def ranked_contributions(wide: DataFrame, id_col: str = "purchase_id", features: list[str] = FOREST_FEATURES,
                         top_k: int | None = None) -> DataFrame:
    """Per id, features ordered by |contribution| desc (ties by name) with their rank."""
    items = F.array(
        *[
            F.struct(
                (-F.abs(F.col(f"c__{f}"))).alias("key"),
                F.lit(f).alias("feature"),
                F.col(f).alias("value"),
                F.col(f"c__{f}").alias("contribution"),
            )
            for f in features
        ]
    )
    ordered = F.array_sort(items)
    if top_k is not None:
        ordered = F.slice(ordered, 1, top_k)
    return wide.select(id_col, F.posexplode(ordered).alias("pos", "item")).select(
        id_col,
        (F.col("pos") + 1).cast("int").alias("rank"),
        "item.feature",
        "item.value",
        "item.contribution",
    )


def force_steps(wide: DataFrame, base_value: float, id_col: str = "purchase_id",
                features: list[str] = FOREST_FEATURES) -> DataFrame:
    """Signed steps from the base value to each id's probability, largest first."""
    items = F.array(
        *[
            F.struct(
                (-F.abs(F.col(f"c__{f}"))).alias("key"),
                F.lit(f).alias("feature"),
                F.col(f"c__{f}").alias("contribution"),
            )
            for f in features
        ]
    )
    ordered = F.array_sort(items)
    # One pass over the sorted steps carries the running total, so each row sorts once.
    step_type = "array<struct<feature:string,contribution:double,start:double>>"
    start = F.struct(F.array().cast(step_type).alias("steps"), F.lit(float(base_value)).alias("total"))
    folded = F.aggregate(
        ordered,
        start,
        lambda acc, x: F.struct(
            F.array_append(
                acc["steps"],
                F.struct(
                    x["feature"].alias("feature"), x["contribution"].alias("contribution"), acc["total"].alias("start")
                ),
            ).alias("steps"),
            (acc["total"] + x["contribution"]).alias("total"),
        ),
    )
    return wide.select(id_col, F.posexplode(folded["steps"]).alias("pos", "s")).select(
        id_col,
        (F.col("pos") + 1).cast("int").alias("step"),
        "s.feature",
        "s.contribution",
        "s.start",
        (F.col("s.start") + F.col("s.contribution")).alias("end"),
    )


def mean_abs_attribution(long: DataFrame, top_k: int = 10) -> DataFrame:
    """Features ranked by mean absolute contribution (ties by name)."""
    agg = long.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs"))
    w = Window.orderBy(F.desc("mean_abs"), F.asc("feature"))
    return (
        agg.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top_k)
        .select("rank", "feature", "mean_abs")
    )


def gini_importance(nodes: DataFrame, features: list[str] = FOREST_FEATURES, top_k: int = 10) -> DataFrame:
    """Normalised impurity decrease per feature, averaged over all trees.

    A split credits its feature with ``w * imp - w_l * imp_l - w_r * imp_r``; each
    tree's credits are divided by their sum (a tree with sum 0 gives zeros), the
    shares are averaged over all trees and normalised to sum to 1.
    """
    n = nodes.dropDuplicates(["tree", "node"])
    child = n.select("tree", F.col("node").alias("child"), "weight", "impurity")
    left = child.withColumnsRenamed({"child": "left_child", "weight": "wl", "impurity": "il"})
    right = child.withColumnsRenamed({"child": "right_child", "weight": "wr", "impurity": "ir"})
    splits = (
        n.filter(F.col("feature").isNotNull())
        .join(left, ["tree", "left_child"])
        .join(right, ["tree", "right_child"])
        .select(
            "tree",
            "feature",
            (F.col("weight") * F.col("impurity") - F.col("wl") * F.col("il") - F.col("wr") * F.col("ir")).alias("credit"),
        )
    )
    per_tree = splits.groupBy("tree", "feature").agg(F.sum("credit").alias("credit"))
    tree_total = F.sum("credit").over(Window.partitionBy("tree"))
    shares = per_tree.withColumn(
        "share", F.when(tree_total != 0, F.col("credit") / tree_total).otherwise(F.lit(0.0))
    )
    n_trees = n.select(F.countDistinct("tree")).first()[0]
    mean_share = shares.groupBy("feature").agg((F.sum("share") / F.lit(float(n_trees))).alias("imp"))
    spark = nodes.sparkSession
    listed = spark.createDataFrame([(f,) for f in features], "feature string")
    allf = listed.join(mean_share, "feature", "full").select("feature", F.coalesce("imp", F.lit(0.0)).alias("imp"))
    total = F.sum("imp").over(Window.partitionBy())
    normalised = allf.withColumn("importance", F.when(total > 0, F.col("imp") / total).otherwise(F.lit(0.0)))
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return (
        normalised.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top_k)
        .select("rank", "feature", "importance")
    )
