"""Column profiling. Each function scans its input once, regardless of the number of columns profiled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.names import applied, quoted_col
from larder.functions.numbers import rounded_share
from larder.functions.text import null_if_missing
from larder.functions.times import valid_epoch_or_null, utc_text, utc_year
from larder.operators.columns import (
    summarize_columns,
    get_string_columns,
    unpivot_columns,
)
from larder.operators.dedupe import top_per_key

# Per-task quantile sketches are first merged into this many groups, so that no single task receives them all.
_SKETCH_GROUPS = 1_024


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row independently with probability ``fraction``; reproducible for the same materialized input."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def describe_table(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data type and null count, along with the table's row count."""
    dtypes, n_rows = dict(df.dtypes), F.count("*")
    return summarize_columns(
        df,
        df.columns,
        column_no=lambda name: F.lit(df.columns.index(name) + 1),
        data_type=lambda name: F.lit(dtypes[name]),
        n_rows=lambda name: n_rows,
        n_null=lambda name: n_rows - F.count(quoted_col(name)),
    )


def missing_counts(
    df: DataFrame, col_names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` and ``n_missing`` (nulls and placeholder strings) per column and optional ``by`` group."""
    string_cols = set(get_string_columns(df))
    n_rows = F.count("*")

    def count_missing(name: str) -> Column:
        return n_rows - F.count(
            applied(null_if_missing, name) if name in string_cols else quoted_col(name)
        )

    return summarize_columns(
        df, col_names, by, n_rows=lambda name: n_rows, n_missing=count_missing
    )


def null_rates(df: DataFrame) -> DataFrame:
    """Return :func:`missing_counts` for every column, with ``null_rate`` rounded to two decimal places."""
    counts = missing_counts(df, df.columns)
    return counts.withColumn(
        "null_rate", rounded_share(F.col("n_missing"), F.col("n_rows"))
    )


def count_values(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` per ``col_name`` and ``col_value``, including null values."""
    values = unpivot_columns(df, col_names, "col_name", "col_value")
    return values.groupBy("col_name", "col_value").agg(F.count("*").alias("n_rows"))


def top_values(df: DataFrame, col_names: Sequence[str], n: int) -> DataFrame:
    """Return each column's ``n`` most frequent values, breaking ties by ascending value with nulls first."""
    top_n = top_per_key(
        count_values(df, col_names), ["col_name"], [F.desc("n_rows"), "col_value"], n
    )
    return top_n.select("col_name", "rank_no", "col_value", "n_rows")


def distinct_counts(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct non-null values per column."""
    values = (
        unpivot_columns(df, col_names, "col_name", "col_value")
        .where(F.isnotnull("col_value"))
        .distinct()
    )
    return summarize_columns(
        values, col_names, n_distinct=lambda name: F.count_if(F.col("col_name") == name)
    )


def approx_quantiles(
    df: DataFrame,
    col_names: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return approximate ``percentiles`` of each numeric column as doubles, ignoring NaN.

    KLL sketches are randomised: the rank is within ``rank_error`` with 99% confidence.
    """
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    sketch = F.col("sketch")
    # Invert the published KLL rank error formula to get the sketch size.
    sketch_size = max(math.ceil((2.296 / rank_error) ** (1 / 0.9723)), 8)

    def build_sketch(name: str) -> Column:
        return F.kll_sketch_agg_double(
            F.when(~F.isnan(quoted_col(name)), quoted_col(name).cast("double")),
            sketch_size,
        ).alias(name)

    partial_sketches = df.groupBy(F.spark_partition_id() % _SKETCH_GROUPS).agg(
        *map(build_sketch, col_names)
    )
    summary = (
        summarize_columns(
            partial_sketches,
            col_names,
            sketch=lambda name: F.kll_merge_agg_double(quoted_col(name), sketch_size),
        )
        .withColumn("n_values", F.zeroifnull(F.kll_sketch_get_n_double(sketch)))
        .withColumn(
            "quantiles",
            F.when(
                F.col("n_values") > 0,
                F.kll_sketch_get_quantile_double(sketch, probabilities),
            ),
        )
    )
    per_percentile = summary.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("place", "percent_level")
    )
    return per_percentile.select(
        "col_name",
        "percent_level",
        "n_values",
        F.get("quantiles", "place").alias("quantile_value"),
    )


def time_range(df: DataFrame, epoch_seconds: Column) -> DataFrame:
    """Return one row with the earliest and latest ``epoch_seconds`` as UTC strings ``min_date`` and ``max_date``."""
    valid_epoch = valid_epoch_or_null(F.col("seconds"))
    bounds = [
        utc_text(F.min(valid_epoch)).alias("min_date"),
        utc_text(F.max(valid_epoch)).alias("max_date"),
    ]
    return df.select(epoch_seconds.alias("seconds")).agg(*bounds)


def year_histogram(df: DataFrame, epoch_seconds: Column, year_col: str) -> DataFrame:
    """Return ``n_rows`` per UTC year of ``epoch_seconds``. Missing or invalid timestamps are counted under null."""
    years = df.select(epoch_seconds.alias("seconds")).select(
        utc_year(F.col("seconds")).alias(year_col)
    )
    return years.groupBy(quoted_col(year_col)).agg(F.count("*").alias("n_rows"))


def top_duplicate_keys(
    df: DataFrame, key: str, epoch_seconds: Column, n: int
) -> DataFrame:
    """Return the ``n`` most frequent duplicate keys with their earliest and latest timestamps."""
    key_stats = df.groupBy(quoted_col(key)).agg(
        F.count("*").alias("count_dup"),
        F.min(epoch_seconds).alias("oldest_t"),
        F.max(epoch_seconds).alias("latest_t"),
    )
    sort_order = [F.desc("count_dup"), quoted_col(key)]
    top_n = key_stats.where(F.col("count_dup") > 1).orderBy(*sort_order).limit(n)
    return top_n.withColumn("rank_no", F.row_number().over(Window.orderBy(*sort_order)))
