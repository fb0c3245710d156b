"""Links between texts of different groups, found without chance in crowds of similar texts.

Shingles have one order for all texts, the rarest first. Two sets that are alike enough share
one of their first shingles, so only texts that do are compared. A shingle whose texts all
belong to one group is left out. Where many texts share a shingle, they are dealt into blocks,
and the blocks are compared two by two; those of the shingle's largest group only with the
others. A bitmap of each set gives a lower bound on how many shingles two sets do not share.
Pairs within that bound are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.store import stored

BLOCK = 1024
BITS = 1024
# Shingles are counted in so many buckets (a power of two); the order only has to be the same for all.
BUCKET_BITS = 20

Sets = Callable[[pa.Array], Iterator[np.ndarray]]


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _bucket_counts(texts: DataFrame, sets: Sets) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BUCKET_BITS, np.int64)
        for b in batches:
            for s in sets(b.column(0)):
                np.add.at(table, _buckets(s), 1)
        found = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(table[found])], ["bucket", "n"])

    total = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(1 << BUCKET_BITS, np.int64)
    table[total["bucket"].to_numpy()] = total["n"].to_numpy()
    return table


def bitmap(shingles: np.ndarray) -> bytes:
    """One bit per place: whether an odd number of the set's shingles fall there."""
    places = np.bincount((shingles & np.uint64(BITS - 1)).astype(np.int64), minlength=BITS)
    return np.packbits((places & 1).astype(bool)).tobytes()


def possible_pairs(place: np.ndarray, group: np.ndarray, size: np.ndarray, bits: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of one place and different groups that may be alike; ``place`` is sorted."""
    left, right = [], []
    for k in range(1, len(place)):
        i = np.flatnonzero(place[k:] == place[:-k])
        if not len(i):
            break
        i = i[group[i] != group[i + k]]
        i = i[np.minimum(size[i], size[i + k]) * 100 >= percent * np.maximum(size[i], size[i + k])]
        apart = np.bitwise_count(bits[i] ^ bits[i + k]).sum(1, dtype=np.int64)
        i = i[apart * (100 + percent) <= (size[i] + size[i + k]) * (100 - percent)]
        left.append(i)
        right.append(i + k)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def open_links(texts: DataFrame, sets: Sets, percent: int, in_tasks: Callable[..., DataFrame]) -> DataFrame:
    """All pairs ``a``, ``b`` of different groups that are alike at ``percent`` or more, of stored
    rows (id, group, text)."""
    counts = texts.sparkSession.sparkContext.broadcast(_bucket_counts(texts, sets))

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, bits, first = [], [], []
            for s in sets(b.column(2)):
                shared = -(-percent * len(s) // 100)
                sizes.append(len(s))
                bits.append(bitmap(s))
                first.append(s[np.lexsort((s, counts.value[_buckets(s)]))[: len(s) - shared + 1]].view(np.int64))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(sizes, pa.int64()), pa.array(bits, pa.binary()), pa.array(first, pa.list_(pa.int64()))], ["id", "group", "size", "bits", "first"])

    shapes = stored(texts.select("id", "group", "text").mapInArrow(first_shingles, "id long, group long, size long, bits binary, first array<long>"), "first-shingles")
    rows = shapes.select("id", "group", F.explode("first").alias("shingle"))
    groups = rows.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("n"))
    shared = groups.groupBy("shingle").agg(F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("top")).filter(F.col("n") > F.col("top.n"))
    blocks = lambda n: F.ceil(n / BLOCK)
    rows = rows.join(shared.select("shingle", F.col("top.group").alias("top"), blocks(F.col("top.n")).alias("tops"), blocks(F.col("n") - F.col("top.n")).alias("others")), "shingle")
    is_top = F.col("group") == F.col("top")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("id"), F.when(is_top, F.col("tops")).otherwise(F.col("others"))))
    to = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    place = lambda kind, a, b: F.xxhash64("shingle", F.lit(kind), a, b)
    own = F.col("own")
    with_top = F.transform(to("tops"), lambda k: place(0, k, own))
    # A single block of others meets itself beside the largest group.
    with_others = F.when(F.col("others") > 1, F.transform(to("others"), lambda k: place(1, F.least(k, own), F.greatest(k, own)))).otherwise(F.array().cast("array<long>"))
    places = F.when(is_top, F.transform(to("others"), lambda k: place(0, own, k))).otherwise(F.concat(with_top, with_others))
    placed = stored(rows.select("id", F.explode(places).alias("place")), "shingle-places")

    def compare(b: pd.DataFrame) -> pd.DataFrame:
        b = b.sort_values("place")
        bits = np.frombuffer(b"".join(b["bits"]), np.uint64).reshape(len(b), BITS // 64)
        i, j = possible_pairs(b["place"].to_numpy(), b["group"].to_numpy(), b["size"].to_numpy(), bits, percent)
        ids = b["id"].to_numpy()
        return pd.DataFrame({"a": np.minimum(ids[i], ids[j]), "b": np.maximum(ids[i], ids[j])}).drop_duplicates()

    pairs = stored(in_tasks(placed.join(shapes.drop("first"), "id"), "place", placed.count(), compare).distinct(), "possible-links")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            alike = [100 * (n := len(np.intersect1d(x, y, assume_unique=True))) >= percent * (len(x) + len(y) - n) for x, y in zip(sets(b.column(2)), sets(b.column(3)))]
            yield b.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    text = lambda end: texts.select(F.col("id").alias(end), F.col("text").alias(f"text_{end}"))
    return pairs.join(text("a"), "a").join(text("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")
