"""Column expressions that parse the raw text of a dump file, used for headers and audits.

Fields are tab-delimited and records are newline-delimited. A field that starts with a double quote
extends to its closing quote and may contain tabs, newlines and escaped (doubled) quotes.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent regex stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^\t\n]*+"
RECORD_PATTERN = rf"(?=[^\n]){_FIELD_PATTERN}(?:\t{_FIELD_PATTERN})*+"


def split_records(text: Column) -> Column:
    """Split a file's text into records, header first, preserving quotes and skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit("\t"), record), F.lit(rf"\t({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, "\t")
    )


def header_names(record: Column) -> Column:
    """Return the unquoted column names in a header record, or an empty array if the record is null."""

    def unquote(name: Column) -> Column:
        unescaped = F.replace(
            F.substr(name, F.lit(2), F.length(name) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(name.startswith('"'), unescaped).otherwise(name)

    return F.coalesce(F.transform(split_fields(record), unquote), F.array())


def missing_header_names(names: Column, required: Sequence[str]) -> Column:
    """Return a sorted array of the ``required`` columns missing from a header's ``names``."""
    return F.sort_array(
        F.array_except(F.lit(list(required)).cast("array<string>"), names)
    )
