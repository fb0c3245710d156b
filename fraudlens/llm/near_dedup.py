"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Documents with the same set of shingles are one text to the join. Each text has a sketch of
minwise tokens. In each of ``TREES`` independent trees, texts branch by one minwise token
after the other, along the path chosen for the tree, until a node is small. Texts in a small
node are compared exhaustively by their sketches. Two texts of similarity s share a node of
depth d in one tree with probability s^d, so a pair at 0.85 is missed by all trees once in a
hundred thousand times at depth 3. Texts whose nodes are still large at the depth where
misses stay that rare are a crowd: the trees link most of them, and ``open_links`` finds every
link that is left between them.

What is alike by its sketches forms clusters, a superset of the links. Only there are texts
read again, and a link is confirmed on the full sets. Comparing stops between texts that are
already connected, so a group of n near copies yields n - 1 links, not n^2, and no link that
would join two groups is left out. A cluster too large for one task is confirmed within the
nodes of the trees first, and then counts as a crowd.

Texts with fewer words than a shingle have one shingle of all their words; texts without words
have none and are linked with nothing. Null texts count as empty.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.components import components
from fraudlens.llm.open_links import open_links
from fraudlens.llm.store import stored
from fraudlens.llm.words import chunks, mix, span_hashes, utf8, word_spans

TREES = 12
DEPTH = 8
TOKENS = TREES * DEPTH
NODE = 2048
# How often all trees together may miss a pair before its texts are compared without chance.
MISSED = 2e-5
# Rows that a task compares together, on average.
TASK_ROWS = 20_000
# How far sketches may underrate a pair: four standard deviations at a similarity of 0.85.
SLACK = 0.15

_random = np.random.default_rng(23)
_factor = _random.integers(0, 1 << 31, TOKENS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_shift = _random.integers(0, 1 << 32, TOKENS).astype(np.uint32)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, as 64-bit hashes."""
    raw, offsets = utf8(texts)
    steps = np.random.default_rng(words).integers(0, 1 << 62, words).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    for i, j in chunks(offsets):
        part, at = raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        starts, ends = word_spans(part, at)
        h, bounds = span_hashes(part, starts, ends, lower=True), np.searchsorted(starts, at)
        n = max(len(h) - words + 1, 0)
        s = mix(sum((h[k : k + n] * steps[k] for k in range(words)), np.zeros(n, np.uint64)))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            few = b - a < words
            yield np.unique(s[a : b - words + 1]) if not few else mix((h[a:b] * steps[: b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else s[:0]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The minwise tokens of a set."""
    low, out = (shingles >> np.uint64(32)).astype(np.uint32), np.empty(TOKENS, np.uint32)
    for i in range(TOKENS):
        out[i] = (low * _factor[i] + _shift[i]).min()
    return out


class Groups:
    """Rows joined into groups; the root of each is its first row."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        for x, y in zip(a.tolist(), b.tolist()):
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            root[max(x, y)] = min(x, y)
        while not np.array_equal(root, up := root[root]):
            root[:] = up


def connect_by_sketch(node: np.ndarray, sketches: np.ndarray, least: float) -> np.ndarray:
    """The root of each row; ``node`` is sorted, and only rows of one node are compared."""
    groups, n = Groups(len(node)), len(node)
    for k in range(1, n):
        same = np.flatnonzero(node[k:] == node[:-k])
        if not len(same):
            break
        open_ = same[groups.root[same] != groups.root[same + k]]
        for s in range(0, len(open_), 20_000):
            i = open_[s : s + 20_000]
            alike = i[(sketches[i] == sketches[i + k]).mean(1) >= least]
            if len(alike):
                groups.join(alike, alike + k)
    return groups.root


def connect_by_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The root of each set; two sets are linked at that similarity or more."""
    n, groups = len(sets), Groups(len(sets))
    size = np.array([len(s) for s in sets])
    words, flat = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.cumsum(size) - size
    mark = np.zeros(len(words), np.int64)
    for i in range(n - 1):
        others = np.flatnonzero(groups.root[i + 1 :] != groups.root[i]) + i + 1
        others = others[np.minimum(size[others], size[i]) * 100 >= percent * np.maximum(size[others], size[i])]
        if not len(others):
            continue
        own = flat[first[i] : first[i] + size[i]]
        mark[own] = 1
        if len(others) * 2 > n:
            shared = np.add.reduceat(mark[flat], first)[others]
        else:
            shared = np.array([mark[flat[first[j] : first[j] + size[j]]].sum() for j in others.tolist()])
        mark[own] = 0
        hits = others[100 * shared >= percent * (size[others] + size[i] - shared)]
        if len(hits):
            groups.join(np.full(len(hits), i), hits)
    return groups.root


def _in_tasks(df: DataFrame, key: str, rows: int, run: Callable[[pd.DataFrame], pd.DataFrame], per_task: int = TASK_ROWS) -> DataFrame:
    """Apply ``run`` to bundles of whole groups of ``key``."""
    n = max(1, math.ceil(rows / per_task))
    return df.withColumn("task", F.pmod(F.xxhash64(key), F.lit(n))).groupBy("task").applyInPandas(run, "a long, b long")


def near_duplicates(df: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` (the smallest id that
    links reach, itself included) and ``kept``. Ids are unique integers."""

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, names, sketches = [], [], []
            for s in shingle_sets(b.column(1), words):
                sizes.append(len(s))
                names.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                sketches.append(sketch(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(sketches, pa.binary())], ["id", "n_shingles", "set_id", "sketch"])

    docs = df.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    shape = stored(docs.mapInArrow(shapes, "id long, n_shingles long, set_id binary, sketch binary"), "shingle-sketches")
    copies = shape.filter("set_id is not null").groupBy("set_id").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = stored(copies.filter("n > 1").select("set_id", "first"), "equal-sets")
    known = shape.select("id", "n_shingles", "set_id").join(repeated, "set_id", "left").select("id", "n_shingles", F.coalesce("first", "id").alias("first"))
    known = stored(known, "sets")
    texts = shape.select("id", "sketch").filter("sketch is not null").join(known.filter("id = first").select("id"), "id")

    # Branch the texts of every tree until all nodes are small.
    paths = F.explode(F.array(*[F.struct(F.lit(t).alias("tree"), F.xxhash64(F.lit(t), F.substring("sketch", t * DEPTH * 4 + 1, 4)).alias("node")) for t in range(TREES)]))
    rows = texts.select("id", "sketch", paths.alias("p")).select("id", "p.tree", "p.node", F.expr(f"substring(sketch, p.tree * {DEPTH * 4} + 1, {DEPTH * 4})").alias("path"))
    sure = max((d for d in range(1, DEPTH + 1) if (1 - (percent / 100) ** d) ** TREES < MISSED), default=1)
    nodes, crowd, depth = None, None, 1
    while True:
        sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        counted = stored(rows.join(sizes, "node"), "tree-nodes")
        last = depth == DEPTH
        small = counted.filter(F.col("n") <= NODE).select("id", "node")
        if depth == sure:
            crowd = counted.filter(F.col("n") > NODE).select("id")
        if last:
            # Texts alike in every token of a path: deal them out around their first ones.
            large = counted.filter(F.col("n") > NODE)
            part = large.withColumn("part", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / (NODE // 2))))
            pivot = large.groupBy("node", "n").agg(F.min("id").alias("id"))
            pivots = pivot.select("id", "node", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("n") / (NODE // 2)) - 1)).alias("part"))
            small = small.union(part.select("id", "node", "part").union(pivots).distinct().select("id", F.xxhash64("node", "part").alias("node")))
        nodes = small if nodes is None else nodes.union(small)
        if last or counted.filter(F.col("n") > NODE).isEmpty():
            break
        rows = counted.filter(F.col("n") > NODE).select("id", "tree", F.xxhash64("node", F.substring("path", depth * 4 + 1, 4)).alias("node"), "path")
        depth += 1
    least = percent / 100 - SLACK

    def alike(b: pd.DataFrame) -> pd.DataFrame:
        b = b.sort_values(["node", "id"])
        ids = b["id"].to_numpy()
        root = connect_by_sketch(b["node"].to_numpy(), np.frombuffer(b"".join(b["sketch"]), np.uint32).reshape(len(b), TOKENS), least)
        linked = np.flatnonzero(root != np.arange(len(b)))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    in_nodes = nodes.join(texts, "id")
    loose = components(_in_tasks(in_nodes, "node", nodes.count(), alike), "alike")
    members = loose.union(loose.select("component", "component").distinct()).toDF("id", "cluster")
    members = stored(members.join(members.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")), "cluster"), "clusters")

    # Confirm within clusters, or within the nodes of those too large for a task.
    places = members.filter(F.col("n") <= NODE).select("id", F.col("cluster").alias("place"))
    large = members.filter(F.col("n") > NODE)
    if not large.isEmpty():
        places = places.union(nodes.join(large, "id").select("id", F.xxhash64("node", "cluster").alias("place")))

    def confirm(b: pd.DataFrame) -> pd.DataFrame:
        b = b.sort_values(["place", "id"])
        ids, out = b["id"].to_numpy(), []
        sets = list(shingle_sets(pa.array(b["text"], pa.string()), words))
        cuts = np.flatnonzero(np.diff(b["place"].to_numpy())) + 1
        for i, j in zip([0, *cuts.tolist()], [*cuts.tolist(), len(b)]):
            if j - i > 1:
                root = connect_by_sets(sets[i:j], percent)
                out += [(ids[i + k], ids[i + r]) for k, r in enumerate(root.tolist()) if k != r]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    wanted = docs.join(places, "id")
    linked = components(_in_tasks(wanted, "place", places.count(), confirm, 2 * NODE), "confirmed")
    crowd = large.select("id") if crowd is None else crowd.union(large.select("id"))
    if not crowd.isEmpty():
        group = F.coalesce("component", "id").alias("group")
        crowded = docs.join(crowd.distinct(), "id").join(linked.withColumnRenamed("vertex", "id"), "id", "left").select("id", group, "text")
        left = open_links(stored(crowded, "crowd"), lambda texts: shingle_sets(texts, words), percent, _in_tasks)
        linked = components(linked.toDF("a", "b").union(left), "all-links")
    found = known.join(linked.withColumnRenamed("vertex", "first"), "first", "left")
    component = F.coalesce("component", "first")
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))
