"""Rings of accounts connected through shared devices or addresses.

Each device and address ties its users to the smallest of them, so a device that thousands of
users share adds thousands of links and not millions of pairs. The links are then contracted
until every user points at the smallest user of the ring. Both steps of a round roughly square
what a user can see, so long chains take few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.session import stored


def shared_links(rows: DataFrame, user: str, items: list[str]) -> DataFrame:
    """``a``, ``b``: each user with the smallest user of every item they have in common."""
    links = None
    for item in items:
        pairs = rows.filter(F.col(item).isNotNull()).select(F.col(item).alias("item"), F.col(user).alias("a")).distinct()
        found = pairs.join(pairs.groupBy("item").agg(F.min("a").alias("b")), "item").filter("a > b").select("a", "b")
        links = found if links is None else links.union(found)
    return links.distinct()


def smallest_connected(links: DataFrame) -> DataFrame:
    """``a``, ``root``: every linked vertex but the roots, with the smallest vertex it is connected to.

    ``links`` has ``a`` > ``b``. Ends when a round leaves all links as they were: each vertex then
    has one link, to its root.
    """
    now, before = stored(links, "ring-links"), None
    while True:
        # The sum tells whether the set of links has changed.
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select("a", F.col("b").alias("root"))
        before = state
        # Tie all larger neighbours of a vertex to the smallest vertex it sees ...
        lowest = now.groupBy("a").agg(F.min("b").alias("low"))
        up = now.join(lowest.withColumnRenamed("a", "b"), "b", "left").select("a", F.coalesce("low", "b").alias("b"))
        # ... and all smaller ones as well.
        up = stored(up.distinct(), "ring-links")
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = stored(down.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "ring-links")


def ring_members(clean: DataFrame, ip: str = "ip_int") -> DataFrame:
    """``user_id``, ``ring_id`` of every user in a ring of at least two; the id is the smallest member."""
    found = smallest_connected(shared_links(clean, "user_id", ["device_id", ip]))
    return found.select(F.col("a").alias("user_id"), F.col("root").alias("ring_id")).union(found.select("root", "root").distinct())


def ring_sizes(clean: DataFrame, members: DataFrame, ip: str = "ip_int") -> DataFrame:
    """Per ring its users, devices, addresses, purchases and fraudulent purchases, each counted once."""
    rows = clean.join(members, "user_id")
    distinct = {"users": "user_id", "devices": "device_id", "addresses": ip, "purchases": "purchase_id"}
    return rows.groupBy("ring_id").agg(
        *[F.count_distinct(c).alias(n) for n, c in distinct.items()],
        F.count_distinct(F.when(F.col("class") == 1, F.col("purchase_id"))).alias("frauds"),
    )
