"""SHA-256 digests of long sorted lists that no task holds whole."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ids joined to one text before they are hashed.
BLOCK = 4096


def id_list_digests(df: DataFrame, key: str, id_col: str, digest: str = "digest") -> DataFrame:
    """Per ``key`` the lower-case hex digest of its distinct integer ids, ascending, joined by commas.

    Neighbouring ids are joined to blocks first. A key with several blocks then has them hashed
    one after the other from a sorted partition. Rows with a null id count for nothing.
    """
    blocks = df.filter(F.col(id_col).isNotNull()).groupBy(key, F.floor(F.col(id_col) / BLOCK).alias("block")).agg(F.array_join(F.transform(F.sort_array(F.collect_set(id_col)), lambda x: x.cast("string")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for b in batches:
            keys, found = [], []
            for k, ids in zip(b.column(0).to_pylist(), b.column(2)):
                if state is None or k != now:
                    if state is not None:
                        keys.append(now)
                        found.append(state.hexdigest())
                    now, state = k, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ids.as_py().encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, b.schema.field(0).type), pa.array(found, pa.string())], [key, digest])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], b.schema.field(0).type), pa.array([state.hexdigest()])], [key, digest])

    kind = df.schema[key].dataType.simpleString()
    return blocks.repartition(F.col(key)).sortWithinPartitions(key, "block").mapInArrow(run, f"`{key}` {kind}, `{digest}` string")
