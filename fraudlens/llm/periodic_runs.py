"""Stretches of text that repeat themselves: all maximal runs of words with a smallest period.

A run is at least two periods long, its words one period apart are equal, and no neighbouring
word continues it. Periods are searched one octave (8 to 15, 16 to 31, ...) at a time, over tiles
of the text that overlap by more than the longest fragment of the octave. Inside a tile, hashes
of short blocks name the few anchors from which some shift of the octave may repeat. At each of
them two Z-functions, one to either side, measure how far every shift holds, so the result
rests on comparing words and never on a hash. Fragments that the tiles report are then shuffled
by document and period and stitched where they overlap by a period or more.

Null and empty texts have no runs. Rows are told apart by id and text: repeated rows share their
runs, and a null id is an id like any other. An empty table gives no runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fraudlens.llm.words import chunks, mix, utf8

SHORTEST = 12
# Words whose anchors are screened together.
TILE_WORDS = 1 << 19


def z_function(s: list) -> list[int]:
    """For each place the length of the longest stretch from there that also starts ``s``."""
    n = len(s)
    z, left, right = [0] * n, 0, 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def runs_at(words: np.ndarray, at: int, periods: np.ndarray, top: int) -> list[tuple[int, int, int, bool]]:
    """How far each of ``periods`` (all below ``top``) holds around place ``at`` of a tile.

    Gives (period, start, end, primitive); stretches are followed for ``2 * top`` words to either
    side. A period is not primitive when a smaller one that divides it holds as well.
    """
    reach, n = 2 * top, len(words)
    low, edge = max(0, at - reach), min(n, at + top - 1)
    ahead = z_function(words[at : at + top + reach].tolist())
    before = words[low:at][::-1].tolist()
    behind = z_function([*before, None, *words[low:edge][::-1].tolist()])
    squares: list[int] = []
    for d in range(1, min(top // 2, len(ahead) - 1) + 1):
        if ahead[d] >= d and not any(d % q == 0 and ahead[q] >= d - q for q in squares):
            squares.append(d)
    out = []
    for p in periods.tolist():
        start = at - behind[len(before) + edge - (at + p) + 1]
        end = at + p + min(ahead[p], reach)
        out.append((p, start, end, not any(q < p and p % q == 0 and ahead[q] >= p - q for q in squares)))
    return out


def _octaves() -> Iterator[tuple[int, int, int, int]]:
    """First period, end of the periods, distance of anchors, and words of a block.

    Two words one period apart stay equal for a period or more (six words or more in the first
    octave, as runs have 12 words), so a whole block after some anchor lies in each such stretch.
    """
    yield 1, 8, 3, 4
    first = 8
    while True:
        yield first, 2 * first, first // 2, first // 2
        first *= 2


def fragments(texts: list[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
    """(text, period, start, end) of overlapping pieces of all runs; texts are arrays of word numbers."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    # A number of its own after each text keeps blocks from running into the next one.
    words = np.concatenate([np.append(texts[i], -1 - i) for i in order]) if order else np.zeros(0, np.int64)
    sizes = np.array([len(texts[i]) for i in order], np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    block, blocks = 1, mix(words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
    cover = np.zeros(len(words) + 1, np.int64)  # how far a run of a short period reaches from each place
    runs = np.zeros((0, 3), np.int64)
    for first, top, gap, size in _octaves():
        long = int(np.searchsorted(-sizes, -max(SHORTEST, 2 * first), "right"))
        if not long:
            return
        used = int(begins[long - 1] + sizes[long - 1]) + 1
        blocks = blocks[:used]
        while block < size:
            blocks = mix(blocks * np.uint64(0xD6E8FEB86659FD93) + np.append(blocks[block:], np.zeros(min(block, used), np.uint64)))
            block *= 2
        shifts = np.lib.stride_tricks.sliding_window_view(np.append(blocks, np.zeros(top, np.uint64)), top - first)
        # A shift inside a run of period ``size`` or less can only be a multiple of that period.
        short = runs[:, 0] <= size
        np.maximum.at(cover, runs[short, 1], runs[short, 2])
        np.maximum.accumulate(cover, out=cover)
        runs = runs[~short]
        text, known = -1, np.zeros(0, np.int64)
        step = -(-max(TILE_WORDS, first) // gap) * gap
        for tile in range(0, used, step):
            until = min(tile + step, used)
            which, shift = np.nonzero(shifts[tile + first : until + first : gap] == blocks[tile:until:gap, None])
            anchor = tile + which * gap
            fresh = anchor + first + shift + size > cover[anchor]
            which, shift = which[fresh], shift[fresh]
            found: dict[int, list[list[int]]] = {}  # the tile's runs by period, in order
            for at, some in zip(*_grouped(which, shift)):
                at = tile + int(at) * gap
                mine = int(np.searchsorted(begins, at, "right")) - 1
                if mine != text:  # how far each period has been followed in this text
                    text, known = mine, np.zeros(top - first, np.int64)
                begin = int(begins[mine])
                place = at - begin
                # Shifts that stay inside the text and are not followed far enough yet.
                some = some[(place + first + some < sizes[mine]) & (known[some] < place + first + some + gap + size)]
                if not len(some):
                    continue
                low = max(0, place - 2 * top)
                tile_words = words[begin + low : begin + min(int(sizes[mine]), place + 3 * top)]
                for p, s, e, primitive in runs_at(tile_words, place - low, first + some, top):
                    known[p - first] = max(known[p - first], low + e)
                    if primitive and e - s >= max(SHORTEST, 2 * p):
                        same = found.setdefault(p, [])
                        s, e = begin + low + s, begin + low + e
                        if same and s <= same[-1][1] - p:
                            same[-1] = [min(s, same[-1][0]), max(e, same[-1][1])]
                        else:
                            same.append([s, e])
            pieces = np.array([(p, s, e) for p, some in found.items() for s, e in some], np.int64).reshape(-1, 3)
            runs = np.append(runs, pieces, axis=0)
            for p, s, e in pieces.tolist():
                mine = int(np.searchsorted(begins, s, "right")) - 1
                yield order[mine], p, s - int(begins[mine]), e - int(begins[mine])


def _grouped(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct sorted keys and the values of each."""
    distinct, first = np.unique(keys, return_index=True)
    return distinct, np.split(values, first[1:]) if len(distinct) else []


def row_key(id_col: str, text: str) -> Column:
    """Tells rows apart by id and text."""
    return F.unhex(F.sha2(F.concat_ws(":", F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("-")), F.coalesce(F.col(f"`{text}`"), F.lit(""))), 256))


def find_runs(df: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """All runs as ``row_key``, ``start``, ``length``, ``period``, in words counted from 0."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            raw, offsets = utf8(b.column("text"))
            for i, j in chunks(offsets):
                number: dict[bytes, int] = {}
                texts = [np.array([number.setdefault(w, len(number)) for w in raw[offsets[t] : offsets[t + 1]].tobytes().split()], np.int64) for t in range(i, j)]
                found = np.array(list(fragments(texts)), np.int64).reshape(-1, 4)
                keys = b.column("row_key").take(pa.array(found[:, 0] + i))
                yield pa.RecordBatch.from_arrays([keys, *(pa.array(found[:, c]) for c in (1, 2, 3))], ["row_key", "period", "start", "end"])

    rows = df.select(row_key(id_col, text).alias("row_key"), F.col(f"`{text}`").alias("text"))
    pieces = rows.mapInArrow(search, "row_key binary, period long, start long, end long").distinct()
    order = Window.partitionBy("row_key", "period").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(reached.isNull() | (F.col("start") > reached - F.col("period")), 1).otherwise(0)
    runs = pieces.withColumn("apart", apart).withColumn("run", F.sum("apart").over(order)).groupBy("row_key", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return runs.select("row_key", "start", (F.col("end") - F.col("start")).alias("length"), "period")


def drop_repeats(df: DataFrame, runs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``runs`` (start, period and length of each, in order) and ``collapsed``: the words, joined
    by one space, that no run contains after its first period. Columns of those names are replaced."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for t, found in zip(pc.fill_null(b.column(text), "").cast(pa.binary()), b.column("runs")):
                words = t.as_py().split()
                if found.is_valid:
                    starts, periods, lengths = (found.values.field(f).to_numpy() for f in range(3))
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, starts + periods, 1)
                    np.add.at(edges, starts + lengths, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                out.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(out, pa.binary()).cast(pa.string())], [*b.schema.names, "collapsed"])

    lists = runs.groupBy("row_key").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    kept = [F.col(f"`{c}`") for c in df.columns if c not in ("runs", "collapsed", "row_key")]
    joined = df.select(*kept, row_key(id_col, text).alias("row_key")).join(lists, "row_key", "left").select(*kept, "runs")
    return joined.mapInArrow(keep, StructType([*joined.schema.fields, StructField("collapsed", StringType())]))
