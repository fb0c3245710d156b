"""Text normalisation that matches Python's ``str.strip`` on Unicode white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() sees it: ASCII controls \t \n \v \f \r,
# the separators U+001C..U+001F, space, U+0085, no-break space U+00A0, U+1680,
# U+2000..U+200A, line and paragraph separators, U+202F, U+205F and U+3000.
UNICODE_SPACE = "".join(map(chr, [
    *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]))


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces and nulls stay."""
    return F.btrim(col, F.lit(UNICODE_SPACE))
