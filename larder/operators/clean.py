"""Row-level cleaning transformations for use with ``DataFrame.transform``. None of them triggers a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions.logic import all_of, any_of, count_true
from larder.functions.names import applied, quoted_col, columns
from larder.functions.numbers import parse_double, parse_long, within
from larder.functions.tags import parse_tags
from larder.functions.text import null_if_missing, match_choice
from larder.operators.columns import (
    with_columns_no_inline,
    require_columns,
    get_string_columns,
)
from larder.schema import NULL_PLACEHOLDERS

Bounds = Mapping[str, tuple[float, float]]


def normalize_missing(
    rows: DataFrame, words: Sequence[str] = NULL_PLACEHOLDERS
) -> DataFrame:
    """Replace the placeholder ``words`` with null in every string column. Other values are unchanged."""
    return rows.withColumns(
        {
            name: applied(null_if_missing, name, tuple(words))
            for name in get_string_columns(rows)
        }
    )


def cast_numbers(
    rows: DataFrame, longs: Sequence[str] = (), doubles: Sequence[str] = ()
) -> DataFrame:
    """Cast string columns to numeric types. Unparseable values become null instead of failing the job."""
    return (
        with_columns_no_inline(rows, _numeric_casts(rows, longs, doubles))
        if longs or doubles
        else rows
    )


def parse_values(
    rows: DataFrame, longs: Sequence[str] = (), doubles: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`cast_numbers` and :func:`normalize_missing` in one projection. Filter with ``filter_no_pushdown``."""
    return normalize_missing(rows.withColumns(_numeric_casts(rows, longs, doubles)))


def _numeric_casts(
    rows: DataFrame, longs: Sequence[str], doubles: Sequence[str]
) -> dict[str, Column]:
    parsers = dict.fromkeys(longs, parse_long) | dict.fromkeys(doubles, parse_double)
    string_cols = set(get_string_columns(rows))
    return {
        name: (
            applied(parse, name)
            if name in string_cols
            else parse(quoted_col(name).cast("string"))
        )
        for name, parse in parsers.items()
    }


def all_non_empty(col_names: Sequence[str]) -> Column:
    """Return whether all string columns in ``col_names`` are non-null and non-empty. The result is never null."""
    return all_of(F.isnotnull(col) & (col != "") for col in columns(col_names))


def drop_incomplete(rows: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows where any string column in ``required_cols`` is null or empty."""
    return rows.where(all_non_empty(required_cols))


def null_count(col_names: Sequence[str]) -> Column:
    """Count the nulls across ``col_names`` in each row."""
    return count_true(map(F.isnull, columns(col_names)))


def any_non_null(col_names: Sequence[str]) -> Column:
    """Return whether any column in ``col_names`` is non-null. Supports any number of columns."""
    return any_of(map(F.isnotnull, columns(col_names)))


def drop_empty_rows(rows: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Drop rows where every column not listed in ``ignore`` is null."""
    checked_cols = [name for name in rows.columns if name not in ignore]
    return rows.where(any_non_null(checked_cols)) if checked_cols else rows


def in_bounds(bounds: Bounds) -> Column:
    """Return whether every column in ``bounds`` is null or within its inclusive range. NaN is out of bounds."""
    return all_of(
        applied(within, name, low, high) for name, (low, high) in bounds.items()
    )


def drop_outliers(rows: DataFrame, bounds: Bounds) -> DataFrame:
    """Drop rows with any value outside its ``bounds``."""
    return rows.where(in_bounds(bounds))


def restrict_values(rows: DataFrame, name: str, choices: Sequence[str]) -> DataFrame:
    """Lowercase the column ``name`` and replace values not in ``choices`` with null."""
    return rows.withColumn(name, match_choice(quoted_col(name), choices))


def split_tags(rows: DataFrame, name: str) -> DataFrame:
    """Parse the raw tag list in column ``name`` into an array, stripping language prefixes."""
    return rows.withColumn(name, parse_tags(quoted_col(name)))


def conform_to_schema(
    rows: DataFrame, schema: StructType, enforce_required: bool = False
) -> DataFrame:
    """Select, reorder and cast the columns of ``rows`` to match ``schema``, dropping extra columns.

    With ``enforce_required``, a null in a non-nullable field fails the job when it is evaluated.
    """
    rows = require_columns(rows, schema.fieldNames())
    dtypes = dict(rows.dtypes)
    for field in schema:
        if dtypes[field.name] != field.dataType.simpleString():
            rows = rows.withColumn(
                field.name, quoted_col(field.name).try_cast(field.dataType)
            )
        if enforce_required and not field.nullable:
            null_error = F.raise_error(f"null in required column {field.name}")
            rows = rows.withColumn(
                field.name, F.coalesce(quoted_col(field.name), null_error)
            )
    return rows
