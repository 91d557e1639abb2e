"""Validation of barcodes (GTINs): 8, 12, 13 or 14 digits, ending in a check digit."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import is_missing

GTIN_LENGTHS = (8, 12, 13, 14)

# Placeholder for a product without a barcode, such as 2000000000008: a prefix, all zeros, and a check digit.
_PLACEHOLDER_PATTERN = r"\A\d\d0+\d\z"


def barcode_status(code: Column) -> Column:
    """Return the first matching status: missing, not_digits, odd_length, placeholder, bad_check_digit or valid."""
    return (
        F.when(is_missing(code), "missing")
        .when(~code.rlike(r"\A\d+\z"), "not_digits")
        .when(~F.length(code).isin(*GTIN_LENGTHS), "odd_length")
        .when(code.rlike(_PLACEHOLDER_PATTERN), "placeholder")
        .when(_weighted_digit_sum(code) % 10 != 0, "bad_check_digit")
        .otherwise("valid")
    )


def _weighted_digit_sum(code: Column) -> Column:
    """Sum the digits with alternating weights 1 and 3 from the right. A valid check digit gives a multiple of ten."""
    digits = (
        F.ascii(F.substring(F.lpad(code, 14, "0"), -position, 1)) - ord("0")
        for position in range(1, 15)
    )
    return sum(
        digit * (3 if position % 2 else 1) for position, digit in enumerate(digits)
    )
