"""Approximate statistics from mergeable sketches. Only the sketches are shuffled, never the raw values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.names import quoted_col
from larder.functions.numbers import total
from larder.operators.columns import summarize_columns

SALT_COLUMN = "_lane"
_N_SALT_BUCKETS = 256


def with_salt_bucket(df: DataFrame) -> DataFrame:
    """Add a salt column for two-stage aggregation, so no single task merges a sketch from every input split."""
    return df.withColumn(SALT_COLUMN, F.spark_partition_id() % _N_SALT_BUCKETS)


def distinct_sketch(value: Column, precision: int) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch with 2^precision registers."""
    # Hash the values first because hll_sketch_agg ignores empty strings.
    return F.hll_sketch_agg(F.when(F.isnotnull(value), F.xxhash64(value)), precision)


def approx_distinct_counts(df: DataFrame, precision: int = 14) -> DataFrame:
    """Return each column's non-null count and approximate distinct count (0.8% standard error by default)."""
    partial_sketches = summarize_columns(
        with_salt_bucket(df),
        df.columns,
        by=[SALT_COLUMN],
        n_values=lambda name: F.count(quoted_col(name)),
        sketch=lambda name: distinct_sketch(quoted_col(name), precision),
    )
    # An empty DataFrame produces no partial sketches, but its columns must still be reported.
    column_names_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("col_name")
    )
    return (
        partial_sketches.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("col_name")
        .agg(
            total("n_values").alias("n_values"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def heavy_hitters(
    df: DataFrame, col_name: str, min_share: float, tracked: int = 6_000
) -> DataFrame:
    """Find the non-null values of ``col_name`` whose estimated share is at least ``min_share``.

    Returns each value, its ``approx_count`` and the exact ``n_total``. Each sketch tracks up to
    ``tracked`` values, and the count error is at most ``2.7 * n_total / tracked``.
    """
    sketch_size = F.lit(tracked)
    top_k = F.lit(min(tracked, round(2 / min_share)))
    partial_sketches = (
        with_salt_bucket(df.where(F.isnotnull(quoted_col(col_name))))
        .groupBy(SALT_COLUMN)
        .agg(
            F.count("*").alias("n"),
            F.call_function(
                "approx_top_k_accumulate", quoted_col(col_name), sketch_size
            ).alias("sketch"),
        )
    )
    # Without a grouping key, approx_top_k_combine fails on a partition that contains no sketch.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("n").alias("n_total"),
        F.call_function("approx_top_k_combine", "sketch", sketch_size).alias("sketch"),
    )
    estimates = F.inline(
        F.call_function("approx_top_k_estimate", "sketch", top_k)
    ).alias(col_name, "approx_count")
    return merged.select(estimates, "n_total").where(
        F.col("approx_count") >= F.col("n_total") * min_share
    )
