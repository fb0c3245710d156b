"""IPv4 text to its 32-bit integer, as a native column expression (no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_IPV4 = 4294967295

# A dotted quad of four decimal octets up to 255 without leading zeros ("0" itself is allowed).
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
DOTTED_QUAD = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
# A plain number: digits, optionally followed by a decimal fraction.
DECIMAL_NUMBER = r"^[0-9]+(\.[0-9]+)?\z"


def ip_to_int(col: Column, strict: bool = False) -> Column:
    """Convert IPv4 text to a bigint, or null when missing or malformed.

    Dotted quads become ``a*2^24 + b*2^16 + c*2^8 + d``; octets above 255, leading
    zeros, padding and IPv6 forms give null. A digit string, optionally with a decimal
    fraction, gives its integer part when that is at most 2^32 - 1; with ``strict`` a
    fraction makes the value malformed instead.
    """
    # The pattern is matched once per address; its octets are then split, not matched again.
    quad_value = F.aggregate(F.split(col, r"\."), F.lit(0).cast("bigint"), lambda value, octet: value * 256 + octet.try_cast("bigint"))

    number_pattern = r"^[0-9]+\z" if strict else DECIMAL_NUMBER
    int_part = F.regexp_replace(F.regexp_extract(col, r"^([0-9]+)", 1), r"^0+(?=[0-9])", "")
    number_value = F.when(F.length(int_part) <= 10, int_part.try_cast("bigint"))
    number_ok = F.coalesce(col.rlike(number_pattern), F.lit(False))

    return (
        F.when(col.rlike(DOTTED_QUAD), quad_value)
        .when(number_ok & (number_value <= MAX_IPV4), number_value)
        .otherwise(F.lit(None).cast("bigint"))
    )
