"""Parse ingredient tags, which appear in dumps as ``en:oat,fr:miel``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import trim_items

# A language prefix: two lower-case letters and a colon.
_PREFIX_PATTERN = "[a-z]{2}:"
_ENGLISH_PREFIX = "en:"


def strip_tags(text: Column) -> Column:
    """Strip surrounding spaces and one language prefix from each tag in a comma-separated string.

    Order, duplicates and empty tags are preserved. Most lists have no spaces and only the English
    prefix, so they take a fast path using literal replacement; the rest fall back to a regex.
    """
    comma = F.lit(",")
    fast_path = F.replace(F.concat(comma, text), F.lit("," + _ENGLISH_PREFIX), comma)
    fallback = F.regexp_replace(
        F.concat(comma, trim_items(text)), "," + _PREFIX_PATTERN, ","
    )
    return F.substr(
        F.when(fast_path.contains(":") | fast_path.contains(" "), fallback).otherwise(
            fast_path
        ),
        F.lit(2),
    )


def parse_tags(text: Column) -> Column:
    """Split the result of :func:`strip_tags` into an array."""
    return F.split(strip_tags(text), ",")


def tag_name(tag: Column) -> Column:
    """Strip surrounding spaces and the language prefix from a raw tag."""
    return F.when(_has_prefix(tag), F.substr(F.trim(tag), F.lit(4))).otherwise(
        F.trim(tag)
    )


def tag_language(tag: Column) -> Column:
    """Return a raw tag's language code, or null if it has no well-formed prefix."""
    return F.when(_has_prefix(tag), F.substring(F.trim(tag), 1, 2))


def _has_prefix(tag: Column) -> Column:
    return tag.startswith(_ENGLISH_PREFIX) | tag.rlike("^ *" + _PREFIX_PATTERN)


def ingredient_set(tags: Column) -> Column:
    """Return the distinct non-null, non-empty elements of a parsed tag list."""
    return F.array_except(tags, F.array(F.lit(""), F.lit(None)))


def sorted_ingredient_set(tags: Column) -> Column:
    """Return :func:`ingredient_set` sorted by code point, so that identical sets compare equal as arrays."""
    return F.sort_array(ingredient_set(tags))
