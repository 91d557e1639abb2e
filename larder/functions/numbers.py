"""Lenient number parsing and exact arithmetic on counts. Both behave the same with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIXED_POINT_PATTERN = r"\A\s*[+-]?\d+(?:\.\d*)?\s*\z"
# Stricter than Spark's cast, which also accepts Java literals such as 3f, 1d and 0x1p3.
_DECIMAL_PATTERN = r"\A\s*(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|[+-]?inf(?:inity)?))\s*\z"


def parse_long(text: Column) -> Column:
    """Parse ``text`` as a long, truncating any fraction. Returns null for exponents, overflow and non-numeric text."""
    return F.when(
        text.rlike(_FIXED_POINT_PATTERN),
        F.substring_index(text, ".", 1).try_cast("long"),
    )


def parse_double(text: Column) -> Column:
    """Parse ``text`` as a double, including NaN and infinities. Returns null for decimal commas, units and words."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def is_finite(number: Column) -> Column:
    """Return whether ``number`` is neither NaN nor infinite, or null for null input."""
    return F.abs(number) < math.inf


def within(number: Column, low: float, high: float) -> Column:
    """Return whether ``number`` is null or between ``low`` and ``high`` inclusive. False for NaN, and never null."""
    return F.isnull(number) | ((number >= low) & (number <= high))


def total(count: Column | str) -> Column:
    """Sum ``count`` as an aggregate, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(count), F.lit(0))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two row counts as decimals, since on large tables a long overflows and a double loses precision."""
    return left.cast("decimal(17, 0)") * right.cast("decimal(17, 0)")


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide with enough precision to correctly order ratios of counts up to 10^12. Null if ``denominator`` is 0."""
    return F.try_divide(
        numerator.cast("decimal(38, 25)"), denominator.cast("decimal(13, 0)")
    )


def rounded_share(numerator: Column, denominator: Column) -> Column:
    """Divide and round half up to two decimals without floating-point error. Null if ``denominator`` is 0."""
    return F.round(exact_ratio(numerator, denominator), 2).cast("double")
