"""Incremental catalogue growth metrics. A small, mergeable summary per load avoids rescanning old loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import null_if_missing
from larder.operators.sketches import SALT_COLUMN, distinct_sketch, with_salt_bucket
from larder.schema import CODE, INGESTED

# 2^16 registers: at most 64 KB per load, and a standard error of 0.4%.
SKETCH_PRECISION = 16


def load_summaries(bronze: DataFrame) -> DataFrame:
    """Return each load's row count and a HyperLogLog sketch of its codes. Append these to a table as loads arrive."""
    sketch = distinct_sketch(null_if_missing(F.col(CODE)), SKETCH_PRECISION)
    return (
        with_salt_bucket(bronze)
        .groupBy(INGESTED, SALT_COLUMN)
        .agg(F.count("*").alias("n_rows"), sketch.alias("code_sketch"))
        .groupBy(INGESTED)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_union_agg("code_sketch").alias("code_sketch"),
        )
    )


def estimate_catalogue_growth(summaries: DataFrame) -> DataFrame:
    """Estimate the per-load and cumulative number of distinct codes."""
    cumulative_window = Window.orderBy(INGESTED).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return summaries.select(
        INGESTED,
        "n_rows",
        F.hll_sketch_estimate("code_sketch").alias("approx_codes"),
        F.hll_sketch_estimate(
            F.hll_union_agg("code_sketch").over(cumulative_window)
        ).alias("approx_codes_so_far"),
    )
