"""Text normalization, placeholder detection and character n-grams.

Regexes evaluated on every row use single-range character classes. The JVM matches a multi-range
class through a chain of calls per character, which made cleaning five times slower.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmroll.functions.encoding import MOJIBAKE_START_PATTERN, repair_mojibake
from firmroll.functions.whitespace import collapse_whitespace

# Placeholder values that suppliers use for a missing rating, site or phone.
PLACEHOLDERS = (
    "n/a",
    "na",
    "нет",
    "нет данных",
    "нет сайта",
    "none",
    "null",
    "undefined",
    "-",
    "—",
)

# Matches words separated by single spaces. Neither character range includes whitespace.
_NORMALIZED_PATTERN = (
    rf"^(?!{MOJIBAKE_START_PATTERN})(?:(?:[\xa1-\x{{167f}}]+|[!-~]+) ?)++(?<! )\z"
)


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def is_normalized(text: Column) -> Column:
    """Cheaply check whether text is normalized. May give false negatives, never false positives."""
    return text.rlike(_NORMALIZED_PATTERN)


def normalize(text: Column) -> Column:
    """Repair the encoding, collapse whitespace and convert empty strings to null.

    The repair runs first because no-break spaces in mojibake represent bytes of the original text.
    """
    return empty_to_null(
        F.when(is_normalized(text), text).otherwise(
            collapse_whitespace(repair_mojibake(text))
        )
    )


def is_placeholder(text: Column) -> Column:
    """Check whether trimmed text is a placeholder for a missing value."""
    return F.lower(text).isin(*PLACEHOLDERS)


def fold_case(text: Column) -> Column:
    """Lowercase text and replace ё with е for name comparison."""
    return F.replace(F.lower(text), F.lit("ё"), F.lit("е"))


def ngrams(text: Column, length: int) -> Column:
    """Return the distinct character n-grams of the given ``length``, without padding."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
    )


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two sets, or null if both are empty."""
    overlap = F.array_size(F.array_intersect(left, right))
    return F.try_divide(overlap, F.array_size(left) + F.array_size(right) - overlap)
