"""Strict numeric parsing and exact rounding. Malformed or overflowing input returns null.

A plain cast is too lenient for accounting: it accepts padding, exponents and values like "NaN".
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftright, when

from gridtally.functions.text import full_match_or_null
from gridtally.model.columns import LONG

NUMBER_PATTERN = r"[+-]?\d+(?:\.\d+)?"


def integer(text: Column | str, to: str = LONG) -> Column:
    """Parse an integer with an optional sign."""
    return full_match_or_null(text, r"[+-]?\d+").try_cast(to)


def number(text: Column | str, to: str = "double") -> Column:
    """Parse a number with an optional fractional part. Decimal types round half up."""
    return full_match_or_null(text, NUMBER_PATTERN).try_cast(to)


def truncate_to_long(value: Column) -> Column:
    """Truncate a number to a long, returning null on overflow."""
    return value.try_cast(LONG)


def round_to_long(value: Column) -> Column:
    """Round to the nearest long (ties away from zero), returning null on overflow."""
    return F.round(value).try_cast(LONG)


def divide_half_up(dividend: Column, divisor: Column | int) -> Column:
    """Divide an integer of up to 37 digits by a positive even one, rounding ties away from zero.

    Decimal division keeps only six decimal places, which can round a quotient to a false tie.
    Subtracting the remainder first makes the division exact.
    """
    divisor = lit(divisor)
    adjusted = F.abs(dividend.cast("decimal(37,0)")) + shiftright(divisor, 1)
    abs_quotient = ((adjusted - adjusted % divisor) / divisor).cast("decimal(38,0)")
    return when(dividend < 0, -abs_quotient).otherwise(abs_quotient)
