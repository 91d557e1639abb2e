"""Split a large shuffle into sequential passes to limit peak disk usage."""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.names import quoted_col
from larder.sources.scratch import temporary_scratch

# Row count above which a shuffle is split into passes.
PASS_ROWS_SETTING = "spark.larder.passRows"
DEFAULT_PASS_ROWS = 1_000_000

# Every pass scans the whole input, and a quarter of the shuffle data is already smaller than that input.
_MAX_PASSES = 4


def count_passes(spark: SparkSession, n_rows: int) -> int:
    """Return the number of passes to use for a shuffle of ``n_rows`` rows."""
    rows_per_pass = int(spark.conf.get(PASS_ROWS_SETTING, str(DEFAULT_PASS_ROWS)))
    return min(max(math.ceil(n_rows / rows_per_pass), 1), _MAX_PASSES)


def compute_in_passes(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    n_passes: int,
    materializer: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Hash ``df`` by ``key`` into ``n_passes`` buckets, apply ``transform`` to each and union the results.

    Each pass materializes its result, using ``materializer`` if given, then cleans up its shuffle files
    and scratch tables. ``df`` is read by every pass and should be materialized.
    """
    bucket = F.pmod(F.xxhash64(quoted_col(key)), F.lit(n_passes))
    results = []
    for pass_index in range(n_passes):
        with temporary_scratch(df.sparkSession) as default_materializer:
            results.append(
                (materializer or default_materializer)(
                    transform(df.where(bucket == pass_index))
                )
            )
    return reduce(DataFrame.union, results)
