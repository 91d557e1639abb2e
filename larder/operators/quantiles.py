"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.names import quoted_col, columns
from larder.operators.columns import union_all
from larder.operators.ordered import (
    RunningSum,
    TotalSum,
    apply_window_functions,
    split_by_hot_keys,
)
from larder.operators.skew import find_hot_keys
from larder.sources.scratch import materialize


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences (``n_rows``) of each non-null value in ``value_col`` per key and materialize the result."""
    non_null_df = df.where(F.isnotnull(quoted_col(value_col)))
    return materialize(
        non_null_df.groupBy(*columns([*keys, value_col])).agg(
            F.count("*").alias("n_rows")
        )
    )


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Return ``n_values`` and one column per named quantile for each key in the output of :func:`value_counts`.

    Uses the nearest-rank method: the p-quantile of n values is the one at ascending rank ceil(p * n),
    without interpolation. Spark's built-in exact percentiles hold all values of a group in one buffer.
    This uses cumulative counts instead, split into blocks for keys with many distinct values.
    """

    def build_quantile_expr(p: Fraction) -> Column:
        has_reached_rank = F.col("_place") * p.denominator >= F.col("_n") * p.numerator
        return F.min(F.when(has_reached_rank, quoted_col(value_col)))

    def compute_quantiles(df: DataFrame) -> DataFrame:
        ranked = apply_window_functions(
            df,
            keys,
            [value_col],
            _place=RunningSum(F.col("n_rows")),
            _n=TotalSum(F.col("n_rows")),
        )
        return ranked.groupBy(*columns(keys)).agg(
            F.max("_n").alias("n_values"),
            *(build_quantile_expr(p).alias(name) for name, p in probabilities.items())
        )

    return union_all(
        map(
            compute_quantiles,
            split_by_hot_keys(counts, keys, [value_col], find_hot_keys(counts, keys)),
        )
    )
