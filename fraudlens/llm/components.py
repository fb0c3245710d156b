"""Connected components of a graph too large for one machine.

Alternates two steps until nothing changes: every vertex ties its larger neighbours, and then
its smaller ones, to the smallest vertex it knows. Each component ends as a star around its
smallest vertex. Minima are taken before any shuffle, and what carries them back is a join
that Spark can split, so a vertex may have any number of neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.store import stored


def components(links: DataFrame, name: str = "links") -> DataFrame:
    """``vertex`` and ``component`` (its smallest vertex) of all ends of the links ``a``, ``b``.

    A vertex that is the smallest of its component has no row.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state == before or not state["n"]:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(smaller.select("e.a", "e.b").filter("a <> b").distinct(), name)
