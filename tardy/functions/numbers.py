"""Strict reading of numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional point and digits, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# How a large or small double is spelled: sign, digit, further digits, exponent.
EXPONENT_SPELLING = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)\z"

_INF = float("inf")


def decimal_text(col: Column | str, pattern: str = DECIMAL_PATTERN) -> Column:
    """True when the text is a decimal number of the given shape."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(pattern), F.lit(False))


def parse_decimal(col: Column | str, pattern: str = DECIMAL_PATTERN) -> Column:
    """Double value of decimal text, or null when the text is not a finite decimal."""
    c = F.col(col) if isinstance(col, str) else col
    value = c.try_cast("double")
    return F.when(decimal_text(c, pattern) & (F.abs(value) < F.lit(_INF)), value)


def plain_decimal_text(col: Column | str) -> Column:
    """A double written as a plain decimal (never ``1.2E7``) that reads back to the same value.

    Spark's own spelling is kept where it is already plain; otherwise the point is shifted
    within its digits, so every magnitude keeps all of them.
    """
    x = F.col(col) if isinstance(col, str) else col
    text = x.cast("string")
    sign, first, rest, power = (F.regexp_extract(text, EXPONENT_SPELLING, i) for i in range(1, 5))
    exponent = power.try_cast("int")
    digits = F.concat(first, rest)
    padded = F.rpad(digits, F.greatest(F.length(digits), exponent + 1), "0")
    fraction = padded.substr(exponent + 2, F.length(padded))
    large = F.concat(sign, padded.substr(F.lit(1), exponent + 1), F.lit("."),
                     F.when(fraction == "", "0").otherwise(fraction))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1),
                     F.regexp_replace(digits, "0+$", ""))
    return F.when(exponent.isNull(), text).when(exponent >= 0, large).otherwise(small)
