"""Column expressions for free-text fields: missing values, categorical values and comma-separated lists."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.schema import NULL_PLACEHOLDERS


def null_if_missing(text: Column, words: Sequence[str] = NULL_PLACEHOLDERS) -> Column:
    """Return ``text`` unchanged, or null if it matches one of ``words``, ignoring case and surrounding spaces."""
    # Most values are longer than every placeholder, so the length check short-circuits the regex.
    exceeds_max_length = (
        F.substring(F.trim(text), max(map(len, words), default=0) + 1, 1) != ""
    )
    is_placeholder = text.rlike(
        rf"(?iu)\A *+(?:{'|'.join(map(re.escape, words))}) *+\z"
    )
    return F.when(exceeds_max_length | ~is_placeholder, text)


def is_missing(text: Column, words: Sequence[str] = NULL_PLACEHOLDERS) -> Column:
    """Return whether ``text`` is null or a placeholder matched by :func:`null_if_missing`. Never null."""
    return F.isnull(null_if_missing(text, words))


def match_choice(text: Column, choices: Sequence[str]) -> Column:
    """Return lower-cased ``text`` if it is one of the lower-case ``choices``, else null. Does not trim spaces."""
    lowered = F.lower(text)
    return F.when(lowered.isin(*choices), lowered)


def trim_items(text: Column) -> Column:
    """Trim the spaces around each item in a comma-separated list."""
    is_padded = text.contains(", ") | text.contains(" ,")
    return F.trim(
        F.when(is_padded, F.regexp_replace(text, " *, *", ",")).otherwise(text)
    )


def list_items(text: Column) -> Column:
    """Split a comma-separated list into trimmed, non-empty items, preserving order."""
    return F.array_remove(F.split(trim_items(text), ","), "")


def distinct_items(text: Column) -> Column:
    """Return :func:`list_items` with duplicates removed."""
    return F.array_distinct(list_items(text))
