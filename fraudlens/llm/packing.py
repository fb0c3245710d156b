"""Pack tokenised documents into training sequences by vector best fit.

Every document is cut into pieces of at most ``capacity`` tokens. A sequence has three
capacities: tokens, documents and attention cost (the sum of squared piece lengths). Pieces
are placed longest first; each goes to the open sequence with room in all three whose
remaining capacities, weighted and taken as shares, have the smallest norm after placement.
A new sequence is opened only when none has room.

Pieces are dealt to tasks at random, ``PIECES_PER_TASK`` to each on average, so no task grows
with the corpus; each task leaves about one sequence partly filled.

Null texts count as empty: they hold only the closing id. Repeated rows are packed as often
as they occur.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fraudlens.llm.store import stored
from fraudlens.llm.words import SpanTable, chunks, joined, utf8, word_spans

PIECES_PER_TASK = 100_000
# Words whose ids a worker remembers, in about 100 MB.
KNOWN_WORDS = 400_000
WORDS_AT_ONCE = 50_000
# Words encoded as one text, and the control character that stands between them.
WORDS_A_LINE = 200
MARK = "\x01"

_tables: dict[str, SpanTable] = {}


def word_ids(tokenizer, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in order, and how many each word has.

    Many words are encoded as one text, with a mark between them that has an id of its own; a call
    for each word costs twice as much. Words that hold the mark themselves are encoded one by one.
    """
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    lines = [f" {MARK} ".encode().join([*words[i : i + WORDS_A_LINE], b""]).decode("utf-8", "replace") for i in range(0, len(words), WORDS_A_LINE)]
    if len(mark) != 1 or sum(x.count(MARK) for x in lines) != len(words):
        texts = [w.decode("utf-8", "replace") for w in words]
        return joined([e.ids for i in range(0, len(texts), WORDS_AT_ONCE) for e in tokenizer.encode_batch_fast(texts[i : i + WORDS_AT_ONCE], add_special_tokens=False)])
    ids, _ = joined([e.ids for e in tokenizer.encode_batch_fast(lines, add_special_tokens=False)])
    ends = np.flatnonzero(ids == mark[0])
    return ids[ids != mark[0]], np.diff(ends, prepend=-1) - 1


class WordTable(SpanTable):
    """Remembers the ids of words."""

    def learn(self, spans: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return word_ids(self.work, spans)


def _table(name: str) -> SpanTable:
    """Ids of words under a tokenizer that never joins text across white space."""
    if name not in _tables:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(SparkFiles.get(name))

        _tables[name] = WordTable(tokenizer, KNOWN_WORDS, 10 * KNOWN_WORDS)
    return _tables[name]


def token_pieces(df: DataFrame, tokenizer_path: str, capacity: int, id_col: str = "doc_id", text: str = "text", end_id: int = 0) -> DataFrame:
    """One row per piece of each text's ids, ``end_id`` last: ``piece``, ``start``, ``length``
    and ``ids`` as little-endian unsigned 32-bit integers."""
    df.sparkSession.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(name)
        for b in batches:
            raw, offsets = utf8(b.column(1))
            for i, j in chunks(offsets):
                part, at = raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
                starts, ends = word_spans(part, at)
                flat, length = table(part, starts, ends)
                sums = np.append(0, np.cumsum(length))[np.searchsorted(starts, at)]
                ids = np.insert(flat, sums[1:], end_id).astype("<u4")
                bounds = sums + np.arange(len(sums))
                cuts = [(k, p, s, min(capacity, bounds[k + 1] - bounds[k] - s)) for k in range(j - i) for p, s in enumerate(range(0, int(bounds[k + 1] - bounds[k]), capacity))]
                row, piece, start, size = (np.array(x, np.int64) for x in zip(*cuts))
                first = bounds[row] + start
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(i, j - i).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(size), pa.array([ids[a : a + n].tobytes() for a, n in zip(first.tolist(), size.tolist())], pa.binary())],
                    [id_col, "piece", "start", "length", "ids"],
                )

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(F.col(id_col), F.col(text)).mapInArrow(run, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


class OpenSequences:
    """Sequences with room left, found by remaining tokens and then by remaining norm."""

    def __init__(self, capacity: tuple[int, int, int], weights: tuple[float, float, float]):
        self.capacity, self.weights = capacity, weights
        self.by_tokens: dict[int, dict[tuple[int, int], list[int]]] = {}
        self.tokens: list[int] = []
        self.count = 0

    def place(self, size: int) -> tuple[int, int]:
        """Put a piece of ``size`` tokens into the best sequence; its number and the offset there."""
        (most, docs, cost), (w0, w1, w2) = self.capacity, self.weights
        need, best, found = size * size, math.inf, None
        for k in range(bisect_left(self.tokens, size), len(self.tokens)):
            left = self.tokens[k]
            share = w0 * ((left - size) / most) ** 2
            if share >= best:
                break
            for rest in self.by_tokens[left]:
                if rest[0] >= 1 and rest[1] >= need:
                    norm = share + w1 * ((rest[0] - 1) / docs) ** 2 + w2 * ((rest[1] - need) / cost) ** 2
                    if norm < best:
                        best, found = norm, (left, rest)
        if found is None:
            number, left, rest = self.count, most, (docs, cost)
            self.count += 1
        else:
            left, rest = found
            group = self.by_tokens[left]
            number = group[rest].pop()
            if not group[rest]:
                del group[rest]
                if not group:
                    del self.by_tokens[left]
                    del self.tokens[bisect_left(self.tokens, left)]
        now = left - size
        if now:
            if now not in self.by_tokens:
                self.by_tokens[now] = {}
                insort(self.tokens, now)
            self.by_tokens[now].setdefault((rest[0] - 1, rest[1] - need), []).append(number)
        return number, most - left


def pack(pieces: DataFrame, capacity: int, max_documents: int | None = None, max_cost: int | None = None,
         weights: tuple[float, float, float] = (1.0, 0.05, 0.05), pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity`` tokens.

    Unset limits on documents and cost are as wide as the token limit allows. A piece whose
    own cost exceeds ``max_cost`` gets a sequence of its own.
    """
    limits = (capacity, max_documents or capacity, max_cost or capacity * capacity)
    tasks = max(1, math.ceil(pieces.count() / pieces_per_task))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        if not held:
            return
        rows = pd.concat(held, ignore_index=True)
        rows = rows.iloc[np.argsort(-rows["length"].to_numpy(), kind="stable")]
        bins = OpenSequences(limits, weights)
        placed = [bins.place(n) for n in rows["length"].tolist()]
        number, offset = np.array(placed, np.int64).reshape(-1, 2).T
        yield rows.assign(sequence_id=number + (TaskContext.get().partitionId() << 32), offset=offset)

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return pieces.repartition(tasks, F.xxhash64(*pieces.columns)).mapInPandas(run, schema)


def pack_documents(df: DataFrame, tokenizer_path: str, capacity: int, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all texts with their place in a sequence and the CRC-32 of their ids."""
    pieces = token_pieces(df, tokenizer_path, capacity, id_col, text).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "token-pieces"), capacity)
