"""Deal documents into shards of nearly equal bytes, equal texts together.

Groups of equal texts are packed by best fit decreasing: the largest first, each into the
shard whose remaining room is the tightest that holds it. The capacity is the smallest at
which the groups need no more than the wanted number of shards. A group larger than an even
share gets a shard of its own, and the others share the rest.

Only sizes that matter one by one are packed one by one. Groups below a small share of the
total are first gathered by hash into ``BUNDLES`` bundles of uneven size, so at most that
many bundles and as many large groups are packed, however many rows there are. Both the
packing and the table that carries it to the rows are bounded by that.

Null texts count as empty. An empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.hashing import unit_interval
from fraudlens.llm.store import stored
from fraudlens.operators.sampling import bucket_bits_for, hash_rank

BUNDLES = 4096
ROW_BYTES = 8


def best_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """The bin of each size, and how many bins of ``capacity`` they take.

    Open bins are kept in order of their remaining room, so the tightest is found by bisection.
    """
    room: list[tuple[int, int]] = []
    placed, bins = [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(room, (sizes[i], -1))
        if at == len(room):
            left, number = capacity, bins
            bins += 1
        else:
            left, number = room.pop(at)
        placed[i] = number
        insort(room, (left - sizes[i], number))
    return placed, bins


def even_bins(sizes: list[int], bins: int) -> list[int]:
    """The bin of each size, for bins filled as evenly as best fit decreasing can."""
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    placed, total, alone = [0] * len(sizes), sum(sizes), 0
    while alone < min(bins - 1, len(order)) and sizes[order[alone]] * (bins - alone) > total:
        placed[order[alone]] = alone
        total -= sizes[order[alone]]
        alone += 1
    rest, left = order[alone:], bins - alone
    if not rest:
        return placed
    own = [sizes[i] for i in rest]
    low, high = max(max(own), -(-total // left)), max(max(own), 2 * -(-total // left) + max(own))
    while low < high:
        middle = (low + high) // 2
        if best_fit_decreasing(own, middle)[1] <= left:
            high = middle
        else:
            low = middle + 1
    for i, b in zip(rest, best_fit_decreasing(own, high)[0]):
        placed[i] = alone + b
    return placed


def shard_documents(df: DataFrame, shards: int, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: id, ``size`` (UTF-8 bytes and ``ROW_BYTES``), ``text_crc32``,
    ``shard`` and ``slot``, its place in the shard."""
    t = F.coalesce(F.col(text), F.lit(""))
    rows = stored(df.select(F.col(id_col), (F.octet_length(t) + ROW_BYTES).cast("long").alias("size"), F.crc32(t.cast("binary")).alias("text_crc32"), F.sha2(t, 256).alias("digest")), "document-sizes")
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).first()
    if not total["n"]:
        return rows.select(id_col, "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    # Squaring a uniform hash makes the bundles uneven, so that small ones fill the last gaps.
    u = unit_interval(F.xxhash64("digest"))
    bundle = F.floor(u * u * BUNDLES).cast("string")
    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"))
    unit = F.when(F.col("size") * BUNDLES > total["size"], F.col("digest")).otherwise(bundle)
    units = groups.groupBy(unit.alias("unit")).agg(F.sum("size").alias("size")).orderBy("unit").collect()
    placed = even_bins([r["size"] for r in units], shards)
    spark = df.sparkSession
    table = F.broadcast(spark.createDataFrame([(r["unit"], b) for r, b in zip(units, placed)], "unit string, shard int"))
    large = F.broadcast(table.filter(F.length("unit") == 64).select(F.col("unit").alias("digest"), F.col("shard").alias("own")))
    dealt = rows.join(large, "digest", "left").withColumn("unit", bundle).join(table, "unit", "left")
    dealt = dealt.select(id_col, "size", "text_crc32", F.coalesce("own", "shard").alias("shard"))
    return hash_rank(dealt, ["shard"], [id_col], "shard slots", bucket_bits_for(total["n"], 6)).withColumnRenamed("_rank", "slot").withColumn("slot", F.col("slot").cast("long"))
