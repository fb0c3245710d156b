"""Column expressions: IP parsing, Unicode trimming, UTC time parts and hash order.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none calls Python per row.
"""

from fraudlens.functions.hashing import order_hash, top_bits
from fraudlens.functions.ip import ip_to_int
from fraudlens.functions.text import strip_unicode
from fraudlens.functions.times import (
    hours_between,
    parse_utc,
    seconds_between,
    utc_date,
    utc_hour,
    weekday_name,
)

__all__ = [
    "hours_between",
    "ip_to_int",
    "order_hash",
    "parse_utc",
    "seconds_between",
    "strip_unicode",
    "top_bits",
    "utc_date",
    "utc_hour",
    "weekday_name",
]
