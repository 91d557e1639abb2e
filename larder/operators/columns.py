"""Operators for selecting, adding and summarising columns."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from larder.functions.names import columns, quoted


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def require_columns(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Select exactly ``col_names``, in order, or raise an error listing all missing columns."""
    if list(col_names) == df.columns:
        return df
    missing_cols = [name for name in col_names if name not in df.columns]
    if missing_cols:
        raise MissingColumnsError(f"missing columns: {', '.join(missing_cols)}")
    return df.selectExpr(*map(quoted, col_names))


def select_existing_columns(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Select ``col_names`` in order, skipping any that do not exist."""
    return require_columns(df, [name for name in col_names if name in df.columns])


def with_columns_no_inline(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``DataFrame.withColumns``, without inlining expensive expressions into later filters.

    The optimizer inlines a projected expression into every predicate that references it. A generator
    acts as an optimization barrier, so each expression is evaluated once per row. Filters on
    the other columns are still pushed down to the scan.
    """
    other_cols = columns(name for name in df.columns if name not in exprs)
    projected = df.select(
        *other_cols, F.inline(F.array(F.struct(*exprs.values()))).alias(*exprs)
    )
    return require_columns(projected, list(dict.fromkeys([*df.columns, *exprs])))


def filter_no_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, so the derived columns in ``condition`` are evaluated only once.

    Unlike with :func:`with_columns_no_inline`, unused derived columns are still pruned.
    """
    return (
        df.withColumn("_passes", F.explode(F.array(condition)))
        .where("_passes")
        .drop("_passes")
    )


def summarize_columns(
    df: DataFrame,
    col_names: Sequence[str],
    by: Sequence[str] = (),
    **metrics: Callable[[str], Column],
) -> DataFrame:
    """Return one row per column in ``col_names`` and ``by`` group, with ``col_name`` and the named metrics.

    Each metric maps a column name to an aggregate expression. All are computed in one pass, and only
    the aggregated result is unpivoted.
    """
    structs = [
        F.struct(F.lit(name), *(metric(name) for metric in metrics.values()))
        for name in col_names
    ]
    aggregated = df.groupBy(*columns(by)).agg(F.array(*structs).alias("_per_column"))
    return aggregated.select(
        *columns(by), F.inline("_per_column").alias("col_name", *metrics)
    )


def unpivot_columns(
    df: DataFrame,
    col_names: Sequence[str],
    name_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``col_names`` to long format, with column names in ``name_col`` and their values in ``value_col``."""
    return df.unpivot(columns(keep), columns(col_names), name_col, value_col)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs`` by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
