"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["purchases", "ip_ranges", "card_transactions", "model_scores", "forest_nodes"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=_key)


def assert_same(df, con, sql: str) -> None:
    res = con.sql(sql)
    assert df.columns == res.columns
    got, exp = rows_of(df.collect()), rows_of(res.fetchall())
    assert len(got) == len(exp)
    # A sum taken in another order may round the sixth decimal the other way.
    assert all(a == b or _close(a, b) for a, b in zip(got, exp)), [x for x in zip(got, exp) if not _close(*x)][:3]


def _close(a: tuple, b: tuple) -> bool:
    return all(x == y or (isinstance(x, float) and isinstance(y, float) and abs(x - y) < 1.5e-6) for x, y in zip(a, b))
