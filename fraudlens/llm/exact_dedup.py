"""Exact de-duplication through a minimal perfect hash over the digests that repeat.

Two texts are equal when they agree after white space is removed. The digests that occur
more than once, each with the row that stays, form the history. It is kept as small blocks:
a block's keys fill as many slots, without gap or clash, under a hash steered by one pilot
number per bucket of keys. A slot holds the full digest and the locator of the row that
stays. A row looks up its one slot and is a repeat only if all 32 bytes of the digest agree;
every other row is in no history and forms a group of its own.

The texts of an earlier corpus can be given as a history too: ``index_corpus`` places all its
distinct digests once. New rows are looked up there first. Those found are repeats of the earlier
corpus, and only the others are grouped.

Rows are counted per digest before any shuffle of the groups, and the lookup is a join that
Spark can split, so one text that makes up a third of all rows costs no single task more.

Null texts count as empty; all texts without other characters are equal. Of equal texts the
one with the most characters stays, then the smallest id. An empty table gives no rows, and an
empty history finds none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.store import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
KEYS_PER_BLOCK = 16
KEYS_PER_BUCKET = 4
PRIME = (1 << 31) - 1


def _number(digest: Column, first: int, length: int) -> Column:
    """``length`` bytes of a binary digest, from 1-based ``first``, as an unsigned number."""
    return F.conv(F.hex(F.substring(digest, first, length)), 16, 10).cast("long")


def text_digests(df: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, the SHA-256 of its text without white space, and its characters."""
    t = F.coalesce(F.col(text), F.lit(""))
    return df.select(F.col(id_col), F.unhex(F.sha2(F.regexp_replace(t, WHITE_SPACE, ""), 256)).alias("digest"), F.char_length(t).cast("long").alias("chars"))


def slot(digest: bytes, pilot: int, size: int) -> int:
    """The slot of a digest in a block of ``size`` slots under its bucket's pilot number."""
    a, b = int.from_bytes(digest[8:12], "big") % (PRIME - 1) + 1, int.from_bytes(digest[12:16], "big")
    return (a * (pilot + 1) + b) % PRIME % size


def _slot(digest: Column, pilot: Column, size: Column) -> Column:
    a, b = _number(digest, 9, 4) % (PRIME - 1) + 1, _number(digest, 13, 4)
    return ((a * (pilot.cast("long") + 1) + b) % PRIME % size.cast("long")).cast("int")


def bucket(digest: bytes, size: int) -> int:
    return digest[7] % math.ceil(size / KEYS_PER_BUCKET)


def place_keys(digests: list[bytes]) -> tuple[list[int], list[int]]:
    """A pilot number for each bucket, and the key that each slot holds.

    Buckets are settled largest first; each takes the first pilot that sends its keys to free
    slots. Keys must be distinct.
    """
    size = len(digests)
    buckets: list[list[int]] = [[] for _ in range(math.ceil(size / KEYS_PER_BUCKET))]
    for i, d in enumerate(digests):
        buckets[bucket(d, size)].append(i)
    pilots, slots = [0] * len(buckets), [-1] * size
    for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
        pilot = 0
        while True:
            at = [slot(digests[i], pilot, size) for i in buckets[b]]
            if len(set(at)) == len(at) and all(slots[s] < 0 for s in at):
                break
            pilot += 1
        pilots[b] = pilot
        for i, s in zip(buckets[b], at):
            slots[s] = i
    return pilots, slots


def build_index(history: DataFrame, blocks: int) -> DataFrame:
    """Blocks of a minimal perfect hash over the distinct ``digest`` of a history with columns
    ``digest``, ``keep_id`` and ``group_size``."""
    keyed = history.groupBy((_number(F.col("digest"), 1, 7) % blocks).alias("block")).agg(F.collect_list(F.struct("digest", "keep_id", "group_size")).alias("rows"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for rows in b["rows"]:
                pilots, slots = place_keys([bytes(r["digest"]) for r in rows])
                out.append((pilots, [rows[i] for i in slots]))
            yield pd.DataFrame({"block": b["block"], "pilots": [p for p, _ in out], "slots": [s for _, s in out]})

    kind = history.schema["keep_id"].dataType.simpleString()
    return keyed.mapInPandas(run, f"block long, pilots array<int>, slots array<struct<digest: binary, keep_id: {kind}, group_size: long>>")


def look_up(rows: DataFrame, index: DataFrame, blocks: int, id_col: str = "doc_id") -> DataFrame:
    """Add the ``keep_id`` and ``group_size`` of each row's digest; both null outside the history."""
    joined = rows.withColumn("block", _number(F.col("digest"), 1, 7) % blocks).join(index, "block", "left")
    size = F.size("slots")
    pilot = F.get("pilots", F.pmod(_number(F.col("digest"), 8, 1), F.ceil(size / F.lit(KEYS_PER_BUCKET))).cast("int"))
    hit = F.get("slots", _slot(F.col("digest"), pilot, size))
    same = hit["digest"] == F.col("digest")
    return joined.select(*rows.columns, F.when(same, hit["keep_id"]).alias("keep_id"), F.when(same, hit["group_size"]).alias("group_size"))


@dataclass(frozen=True)
class DigestIndex:
    """A stored minimal perfect hash over the distinct texts of a corpus."""

    table: DataFrame
    blocks: int


def _place(history: DataFrame) -> DigestIndex:
    history = stored(history, "known-digests")
    blocks = max(1, math.ceil(history.count() / KEYS_PER_BLOCK))
    return DigestIndex(stored(build_index(history, blocks), "digest-index"), blocks)


def _winners(rows: DataFrame, id_col: str) -> DataFrame:
    best = F.struct(F.col("chars"), (-F.col(id_col)).alias("least"))
    return rows.groupBy("digest").agg(F.max_by(id_col, best).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def index_corpus(df: DataFrame, id_col: str = "doc_id", text: str = "text") -> DigestIndex:
    """Place every distinct text of a corpus, with the row that stays, for later corpora to be checked against."""
    return _place(_winners(text_digests(df, id_col, text), id_col))


def exact_duplicates(df: DataFrame, id_col: str = "doc_id", text: str = "text", earlier: DigestIndex | None = None) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    With an ``earlier`` corpus there is also ``known``: the row repeats a text of that corpus. It is
    then not kept, and ``keep_id`` and ``group_size`` are those of the earlier corpus.
    """
    rows = text_digests(df, id_col, text)
    if earlier:
        checked = stored(look_up(rows, earlier.table, earlier.blocks, id_col), "checked-digests")
        digest = F.lower(F.hex("digest")).alias("text_sha256")
        repeats = checked.filter("group_size is not null").select(id_col, "keep_id", "group_size", F.lit(False).alias("kept"), digest, F.lit(True).alias("known"))
        rows = checked.filter("group_size is null").select(*rows.columns)
        return _group(rows, id_col).withColumn("known", F.lit(False)).unionByName(repeats)
    return _group(stored(rows, "digests"), id_col)


def _group(rows: DataFrame, id_col: str) -> DataFrame:
    index = _place(_winners(rows, id_col).filter("group_size > 1"))
    found = look_up(rows, index.table, index.blocks, id_col)
    keep = F.coalesce("keep_id", id_col)
    return found.select(id_col, keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), (keep == F.col(id_col)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
