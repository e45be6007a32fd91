"""Lenient integer parsing of years and citation counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A decimal number: digits with an optional fraction (or a bare fraction)
# and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DECIMAL_PARTS = r"^([+-]?)(\d*)\.?(\d*)[eE]?([+-]?\d*)$"



def _truncated(text: Column) -> Column:
    """A decimal number with fraction or exponent cut to whole digits; null beyond 64 bits.

    The point is moved in the text, as a double would round long numbers.
    """
    sign, whole, fraction, exponent = (F.regexp_extract(text, DECIMAL_PARTS, k) for k in range(1, 5))
    power = F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("int"))
    digits = F.ltrim(F.concat(whole, fraction), F.lit("0"))
    places = F.length(digits) - F.length(fraction) + power.cast("bigint")  # digits before the point
    value = F.when((places <= 0) | (digits == ""), F.lit("0")).when(
        places <= 19, F.rpad(F.substring(digits, F.lit(1), places.cast("int")), places.cast("int"), F.lit("0")))
    return F.concat(sign, value).try_cast("bigint")


def lenient_int(col: Column | str) -> Column:
    """Parse a year or count to BIGINT, with 0 for anything unusable.

    After trimming white space, a signed run of digits is read as an
    integer, a decimal number (fraction and exponent allowed) is truncated
    toward zero, JSON ``true``/``false`` give 1/0.  Null, empty text, words,
    NaN, infinities and values outside the 64-bit range all give 0.  The
    regular expressions gate the casts, so text such as ``"1d"`` or
    ``"Infinity"`` that Java would accept is still 0.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.regexp_replace(c.cast("string"), r"^\s+|\s+$", "")
    as_long = text.try_cast("bigint")
    return (
        F.when(text.rlike(INTEGER_PATTERN), F.coalesce(as_long, F.lit(0).cast("bigint")))
        .when(text.rlike(DECIMAL_PATTERN), F.coalesce(_truncated(text), F.lit(0).cast("bigint")))
        .when(text == F.lit("true"), F.lit(1).cast("bigint"))
        .otherwise(F.lit(0).cast("bigint"))
    )
