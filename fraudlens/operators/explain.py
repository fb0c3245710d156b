"""Explaining MLlib random forests: node export and batched path attributions.

A fitted ``RandomForestClassificationModel`` is saved to the shared folder and its
node data read back as a node table (tree, node, feature index, threshold, children,
class-1 value, weight, impurity). The saved layout is the one MLlib writes for its
own reload; a test pins it by checking that the exported nodes reproduce MLlib's
probabilities.

Forests from MLlib have too many nodes to compile into expressions, so attributions
are computed batch-wise: the node arrays are broadcast and each Arrow batch of rows
walks all trees level by level in NumPy. Larger forests are broadcast some trees at a
time, and each pass adds its trees' share to the stored rows. Along the path each step credits
``value(child) - value(node)`` to the split feature; credits are averaged over trees,
so the mean root value plus the contributions equals the forest probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.session import scratch_path, stored

# Nodes sent to every executor at once (about 40 bytes per node in the arrays).
BROADCAST_NODES = 5_000_000


def mllib_forest_nodes(spark: SparkSession, model) -> DataFrame:
    """The node table of a fitted MLlib random forest classifier."""
    path = scratch_path(spark, "forest-model")
    model.write().overwrite().save(path)
    data = spark.read.parquet(f"{path}/data")
    nd = F.col("nodeData")
    total = F.aggregate(nd["impurityStats"], F.lit(0.0), lambda a, x: a + x)
    is_split = nd["leftChild"] >= 0
    return data.select(
        F.col("treeID").cast("int").alias("tree"),
        nd["id"].cast("int").alias("node"),
        F.when(is_split, nd["split"]["featureIndex"]).cast("int").alias("feature_index"),
        F.when(is_split, nd["split"]["leftCategoriesOrThreshold"][0]).alias("threshold"),
        F.when(is_split, nd["leftChild"]).cast("int").alias("left_child"),
        F.when(is_split, nd["rightChild"]).cast("int").alias("right_child"),
        F.when(total > 0, nd["impurityStats"][1] / total).otherwise(F.lit(0.0)).alias("value"),
        total.alias("weight"),
        nd["impurity"].alias("impurity"),
    )


class NodeArrays:
    """Dense per-tree arrays of a node table, small enough to broadcast."""

    def __init__(self, nodes: pd.DataFrame):
        nodes = nodes.sort_values(["tree", "node"])
        trees = sorted(nodes["tree"].unique())
        width = int(nodes["node"].max()) + 1
        shape = (len(trees), width)
        self.n_trees = len(trees)
        self.feature = np.full(shape, -1, dtype=np.int64)
        self.threshold = np.zeros(shape)
        self.left = np.full(shape, -1, dtype=np.int64)
        self.right = np.full(shape, -1, dtype=np.int64)
        self.value = np.zeros(shape)
        index = {t: i for i, t in enumerate(trees)}
        ti = nodes["tree"].map(index).to_numpy()
        ni = nodes["node"].to_numpy()
        known = np.zeros(shape, dtype=bool)
        known[ti, ni] = True
        children = nodes[["left_child", "right_child"]].fillna(-1).to_numpy().astype(np.int64)
        inside = ((children >= 0) & (children < width)).all(axis=1)
        at = np.clip(children, 0, width - 1)
        # A node lacking a feature or a child is a leaf.
        split = nodes["feature_index"].notna().to_numpy() & inside & known[ti, at[:, 0]] & known[ti, at[:, 1]]
        self.feature[ti[split], ni[split]] = nodes["feature_index"].to_numpy()[split].astype(np.int64)
        self.threshold[ti[split], ni[split]] = nodes["threshold"].to_numpy()[split]
        self.left[ti[split], ni[split]] = nodes["left_child"].to_numpy()[split].astype(np.int64)
        self.right[ti[split], ni[split]] = nodes["right_child"].to_numpy()[split].astype(np.int64)
        self.value[ti, ni] = nodes["value"].to_numpy()

    def base_value(self) -> float:
        return float(self.value[:, 0].mean())

    def attribute(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row: contributions (n x p) and probability (n)."""
        n, p = x.shape
        contrib = np.zeros((n, p))
        prob = np.zeros(n)
        rows = np.arange(n)
        for t in range(self.n_trees):
            node = np.zeros(n, dtype=np.int64)
            active = self.feature[t, node] >= 0
            while active.any():
                r, nd = rows[active], node[active]
                f = self.feature[t, nd]
                go_left = x[r, f] <= self.threshold[t, nd]
                child = np.where(go_left, self.left[t, nd], self.right[t, nd])
                np.add.at(contrib, (r, f), self.value[t, child] - self.value[t, nd])
                node[active] = child
                active = self.feature[t, node] >= 0
            prob += self.value[t, node]
        return contrib / self.n_trees, prob / self.n_trees


def path_credits(rows: DataFrame, nodes: DataFrame, features: str = "features",
                 broadcast_nodes: int = BROADCAST_NODES) -> DataFrame:
    """Add ``credits`` (the contribution of each position of ``features``) and ``probability``.

    ``nodes`` is a fitted model; at most ``broadcast_nodes`` of it (or one tree) are collected and
    broadcast at a time.
    """
    sizes = {r["tree"]: r["count"] for r in nodes.groupBy("tree").count().orderBy("tree").collect()}
    groups: list[list[int]] = []
    room = 0
    for tree, size in sizes.items():
        if not groups or size > room:
            groups.append([])
            room = broadcast_nodes
        groups[-1].append(tree)
        room -= size
    found = rows.withColumns({
        "credits": F.transform(features, lambda x: F.lit(0.0)), "probability": F.lit(0.0)})
    for i, trees in enumerate(groups):
        arrays = rows.sparkSession.sparkContext.broadcast(NodeArrays(nodes.filter(F.col("tree").isin(trees)).toPandas()))
        share = len(trees) / len(sizes)

        def add(batches: Iterator[pa.RecordBatch], arrays=arrays, share=share) -> Iterator[pa.RecordBatch]:
            for b in batches:
                if not b.num_rows:
                    continue
                x, before = (b.column(c).flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, -1) for c in (features, "credits"))
                contrib, prob = arrays.value.attribute(x)
                total = (before + contrib * share).reshape(-1)
                ends = pa.array(np.arange(b.num_rows + 1, dtype=np.int32) * x.shape[1])
                new = {"credits": pa.ListArray.from_arrays(ends, pa.array(total)),
                       "probability": pa.array(b.column("probability").to_numpy() + prob * share)}
                yield pa.RecordBatch.from_arrays([new.get(n, b.column(n)) for n in b.schema.names], b.schema.names)

        found = found.mapInArrow(add, found.schema)
        if i + 1 < len(groups):
            found = stored(found, "credits")
    return found


def forest_attributions(rows: DataFrame, nodes: DataFrame, id_col: str, names: list[str], features: str = "features",
                        broadcast_nodes: int = BROADCAST_NODES) -> DataFrame:
    """Long form (id, slot, feature, value, contribution) plus each row's probability."""
    found = path_credits(rows.select(id_col, F.col(features).alias("value")), nodes, "value", broadcast_nodes)
    listed = found.withColumnRenamed("credits", "contribution").withColumn("feature", F.array(*map(F.lit, names)))
    return listed.select(
        id_col, "probability", F.posexplode(F.arrays_zip("feature", "value", "contribution")).alias("slot", "of")
    ).select(id_col, "slot", "of.feature", "of.value", "of.contribution", "probability")
