"""Exact search for the vectors with the highest inner product, by the threshold algorithm.

A block of vectors keeps one list per dimension, sorted by component. The lists are read from
both ends, all to the same depth, for a block of queries together. No vector that is still unseen
can score more than a query's product with the components at that depth at its better ends; a
query is done once this bound is below its k-th best score so far. Seen vectors are scored in full
for all open queries by one matrix product, so the result is exact.

Blocks have a fixed number of vectors and queries are dealt in blocks as well. A task holds
one block of each, and only k rows per query and block are merged at the end.

Vectors that are null or hold a null or non-finite component take no part. Components count
as floor(scale * x). Vectors of different lengths never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096
SCALE = 256
# Entries read from either end of every list before the bound is checked again, doubled each time.
FIRST_DEPTH = 64
# Queries scored by one matrix product, which bounds the memory for their scores.
QUERIES_AT_ONCE = 256


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the k highest scores and their ids (one row of ids per row), ties to smaller ids."""
    least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
    row, column = np.nonzero(scores >= least[:, None])
    order = np.lexsort((ids[row, column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    row, column, place = row[place < k], column[place < k], place[place < k]
    found, names = np.full((len(scores), k), -np.inf), np.zeros((len(scores), k), ids.dtype)
    found[row, place], names[row, place] = scores[row, column], ids[row, column]
    return found, names


def top_in_block(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best scores and ids of a block for each query, without the query's own id.

    Missing places have the score -inf. All numbers are whole; they are kept as doubles where every
    product fits one exactly.
    """
    if not vectors.shape[1]:  # vectors without components score 0
        queries, vectors = np.zeros((len(queries), 1), np.int64), np.zeros((len(vectors), 1), np.int64)
    size = vectors.shape[1]
    if float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * size < 2**53:
        queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    lists = np.argsort(vectors, axis=0, kind="stable")
    parts = [_search(queries[i : i + QUERIES_AT_ONCE], own[i : i + QUERIES_AT_ONCE], vectors, lists, ids, k) for i in range(0, len(queries), QUERIES_AT_ONCE)]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _search(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, lists: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    n, size = vectors.shape
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    scores, names = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), ids.dtype)
    seen, opened = np.zeros(n, bool), np.arange(len(queries))
    depth, step = 0, FIRST_DEPTH
    while depth < n and len(opened):
        upto = min(n, depth + step)
        new = np.unique(np.append(lists[depth:upto], lists[n - upto : n - depth]))
        new = new[~seen[new]]
        seen[new] = True
        found = (queries[opened] @ vectors[new].T).astype(np.float64)
        for c in np.flatnonzero(np.isin(ids[new], own[opened])).tolist():
            found[own[opened] == ids[new[c]], c] = -np.inf
        both = np.append(scores[opened], found, axis=1), np.append(names[opened], np.broadcast_to(ids[new], found.shape), axis=1)
        scores[opened], names[opened] = _best(*both, k)
        columns = np.arange(size)
        bound = up[opened] @ vectors[lists[n - upto], columns] + down[opened] @ vectors[lists[upto - 1], columns]
        opened = opened[bound >= scores[opened, k - 1]] if not seen.all() else opened[:0]
        depth, step = upto, 2 * step
    return scores, names


def _quantised(vector: Column) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))


def _whole(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def top_products(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per query the ``k`` other vectors of highest product: ``query_id``, ``rank``, id, ``score``."""
    def blocks(df: DataFrame, name: str, rows: int) -> tuple[DataFrame, int]:
        kept = df.filter(_whole(F.col(vector))).select(F.col(id_col).alias("id"), _quantised(F.col(vector)).alias("v"))
        n = max(1, -(-kept.count() // rows))
        return kept.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(n))), n

    rows, n_rows = blocks(vectors, "block", VECTORS_PER_BLOCK)
    asked, n_asked = blocks(queries, "part", QUERIES_PER_BLOCK)
    # Each block of vectors meets each block of queries once.
    rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_asked - 1).cast("long"))))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_rows - 1).cast("long"))))

    def search(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        asked_sizes, sizes = q["v"].map(len), v["v"].map(len)
        for size in sorted(set(asked_sizes) & set(sizes)):
            mine, theirs = q[asked_sizes == size], v[sizes == size]
            scores, names = top_in_block(np.stack(mine["v"].to_numpy()), mine["id"].to_numpy(), np.stack(theirs["v"].to_numpy()), theirs["id"].to_numpy(), k)
            row, place = np.nonzero(scores > -np.inf)
            out.append((mine["id"].to_numpy()[row], names[row, place], scores[row, place].astype(np.int64)))
        return pd.DataFrame(dict(zip(["query_id", id_col, "score"], map(np.concatenate, zip(*out)))))

    kind = vectors.schema[id_col].dataType.simpleString()
    found = asked.groupBy("part", "block").cogroup(rows.groupBy("part", "block")).applyInPandas(search, f"query_id {kind}, `{id_col}` {kind}, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
