"""Parse numeric strings and round ratios without floating-point error.

Spark's casts are more lenient than the directory's rules (they accept ``4.5d`` and ``Infinity``),
so every cast here is guarded by a regex.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmroll.functions.binding import let, record
from firmroll.functions.text import is_placeholder
from firmroll.functions.whitespace import trim

MAX_RATING = 5

# A dozen characters of scientific notation can expand to gigabytes. Cap the number of zeros at
# what a task can reasonably hold in memory, roughly the size of a small file.
MAX_EXPONENT = 1 << 25

_DECIMAL = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DECIMAL_PARTS = r"([0-9]*+)\.?([0-9]*+)[eE]?(.*)"
_INTEGER = r"^-?[0-9]++\z"
_NEGATIVE = "^-[0.]*+[1-9]"
_DIGITS_BEYOND_MAX = rf"^\+?[0.]*+{MAX_RATING}[0.]*+[1-9]"

# Fast-path formats that cover nearly all values and need no further validation.
_SIMPLE_RATING = r"^(?:[0-4]\.[0-9]|5\.0|[0-5])\z"
_SIMPLE_COUNT = r"^[0-9]{1,9}\z"


def parse_rating(cell: Column) -> Column:
    """Parse a rating into a struct of ``value``, ``error`` and the intermediate strings.

    ``given`` is the trimmed input, or null if blank. ``text`` also has its first comma replaced by
    a dot, and is null for a placeholder: a missing rating is null, never 0. ``value`` is rounded
    half up to one decimal place. The error codes are NOT_A_NUMBER and OUT_OF_RANGE.
    """
    trimmed = F.when(trim(cell) != "", trim(cell))

    def validate(text: Column) -> Column:
        # Values just outside the range round to the bounds as doubles, so check their digits.
        approx = text.try_cast("double")
        above_max = (approx > MAX_RATING) | (
            (approx == MAX_RATING) & text.rlike(_DIGITS_BEYOND_MAX)
        )
        is_number = text.rlike(_DECIMAL)
        out_of_range = text.rlike(_NEGATIVE) | above_max
        error = F.when(is_number, "OUT_OF_RANGE").otherwise("NOT_A_NUMBER")
        # Zero out tiny values: rounding 1e-999999999 as a decimal would compute 10**999999999.
        value = F.when(approx < 0.01, "0").otherwise(text).try_cast("decimal(2,1)")
        return F.when(
            ~is_number | out_of_range,
            record(value=None, error=error, given=trimmed, text=text),
        ).otherwise(record(value=value, error=None, given=trimmed, text=text))

    cleaned = F.when(
        ~is_placeholder(trimmed), F.regexp_replace(trim(cell), "^([^,]*+),", "$1.")
    )
    fast_path = record(
        value=cell.try_cast("decimal(2,1)"), error=None, given=cell, text=cell
    )
    return F.when(cell.isNull() | cell.rlike(_SIMPLE_RATING), fast_path).otherwise(
        let(cleaned, validate)
    )


def parse_count(cell: Column) -> Column:
    """Parse a count into a struct of ``value`` and ``error``, exactly one of which is null.

    Blanks parse as 0. The error codes are NOT_AN_INTEGER, NEGATIVE and TOO_LARGE (int32 overflow).
    """

    def validate(text: Column) -> Column:
        value = text.try_cast("int")
        return (
            F.when(text.isNull() | (text == ""), record(value=0, error=None))
            .when(~text.rlike(_INTEGER), record(value=None, error="NOT_AN_INTEGER"))
            .when(text.rlike(_NEGATIVE), record(value=None, error="NEGATIVE"))
            .otherwise(record(value=value, error=F.when(value.isNull(), "TOO_LARGE")))
        )

    fast_path = record(value=cell.try_cast("int"), error=None)
    return F.when(cell.rlike(_SIMPLE_COUNT), fast_path).otherwise(
        let(trim(cell), validate)
    )


def to_plain_decimal(number: Column, most_zeros: int = MAX_EXPONENT) -> Column:
    """Losslessly convert a numeric string to plain decimal notation without redundant zeros.

    If the absolute exponent exceeds ``most_zeros``, the input is returned unchanged.
    """
    integer_part, fraction, exponent = (
        F.regexp_extract(number, f"[+-]?{_DECIMAL_PARTS}", group) for group in (1, 2, 3)
    )

    def shift_point(shift: Column) -> Column:
        zero = F.lit("0")
        digits = F.concat(
            F.repeat(zero, -shift), integer_part, fraction, F.repeat(zero, shift)
        )
        point_pos = F.length(integer_part) + F.greatest(shift, F.lit(0)) + 1
        stripped = F.btrim(F.overlay(digits, F.lit("."), point_pos, F.lit(0)), zero)
        signed = F.concat(
            F.when(number.startswith("-"), "-").otherwise(""), zero, stripped
        )
        canonical = F.regexp_replace(
            signed, r"^-(?=0\.\z)|(?<=^|^-)0(?=[0-9])|\.\z", ""
        )
        return F.when(shift.between(-most_zeros, most_zeros), canonical).otherwise(
            number
        )

    return let(
        F.when(exponent == "", 0).otherwise(exponent.try_cast("int")), shift_point
    )


def parse_paging_parameter(text: Column, default: int, max_value: Column) -> Column:
    """Parse a pagination parameter, truncated and clamped to 1..max_value. Invalid input is 1."""

    def truncate(value: Column) -> Column:
        # Values outside the double range need no expansion: the cast yields zero or infinity.
        integer = F.regexp_replace(
            to_plain_decimal(value, most_zeros=10_000), r"\.[0-9]*+\z", ""
        )
        return F.when(value.rlike(_DECIMAL), integer.try_cast("double"))

    number = F.when(text.isNull(), default).otherwise(let(trim(text), truncate))
    return F.least(F.greatest(number, F.lit(1)), max_value).cast("bigint")


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int, scale: int
) -> Column:
    """Divide two integers, rounding the exact quotient half away from zero.

    The denominator is a count; 0 gives null. Dividing decimals and then rounding would round twice.
    """
    scaled = numerator.cast("decimal(25,0)") * (2 * 10**scale)
    offset = F.when(numerator < 0, -denominator).otherwise(denominator)
    quotient = F.when(
        denominator > 0, F.call_function("div", scaled + offset, denominator * 2)
    )
    return (quotient * Decimal(1).scaleb(-scale)).cast(f"decimal({precision},{scale})")


def percent(count: Column, total: Column, precision: int = 4) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded to one decimal place."""
    return rounded_ratio(count * 100, total, precision, 1)
