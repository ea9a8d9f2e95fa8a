"""Whitespace handling that matches suppliers' tools, which strip more than Spark's ``trim``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace, the Unicode space and line separators, and the byte order mark.
_CODE_POINTS = (
    *range(0x0009, 0x000E),
    0x0020,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
    0xFEFF,
)
WHITESPACE = "".join(map(chr, _CODE_POINTS))


def trim(text: Column) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space and trim the result."""
    spaces_only = F.translate(text, WHITESPACE, " " * len(WHITESPACE))
    return F.trim(F.regexp_replace(spaces_only, "  +", " "))
