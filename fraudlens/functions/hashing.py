"""Repeatable pseudo-random order for sampling and splitting.

Rows are ordered by a 64-bit hash of a salt and their identifying columns. Unlike
``rand()``, the order is the same whatever the partitioning, and a different salt per
operator keeps the choices of different operators independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_hash(salt: str, *cols: Column | str) -> Column:
    """A 64-bit hash of the salt and the given columns."""
    return F.xxhash64(F.lit(salt), *cols)


def top_bits(h: Column, bits: int) -> Column:
    """The top ``bits`` bits of a 64-bit hash, as a bucket number 0 .. 2^bits - 1."""
    return F.shiftrightunsigned(h, 64 - bits).cast("int")


def unit_interval(h: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
