"""Deduplicate a DataFrame by key, keeping the latest, top-ranked or arbitrary rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.names import quoted_col, columns
from larder.operators.columns import require_columns


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key sorted by ``order``, numbered from 1 in ``rank_no``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so each task emits at
    most ``n`` rows per key regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*columns(keys)).orderBy(*order))
    return df.withColumn("rank_no", row_number).where(F.col("rank_no") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping only the first row sorted by ``order``."""
    return top_per_key(df, keys, order, 1).drop("rank_no")


def any_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping an arbitrary row."""
    return df.dropDuplicates(list(keys))


def latest_per_key(
    df: DataFrame,
    key: str,
    time_col: str,
    is_hot_key: Column | None = None,
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return all rows with the latest ``time_col`` per key, including ties and duplicates. Drop null keys and times.

    Uses one shuffle. Ties are unbounded, so keys matching ``is_hot_key`` (see ``find_hot_keys``) are salted
    to keep their rows distributed, and their latest timestamps (one row per hot key) are broadcast.
    ``preprocess`` is a row-level cleaning step. It runs after the hot-key filter, so that filter can be pushed down.
    """

    def prepare_candidates(input_df: DataFrame) -> DataFrame:
        return preprocess(input_df).where(
            F.isnotnull(quoted_col(key)) & F.isnotnull(quoted_col(time_col))
        )

    candidates = prepare_candidates(df)
    partition_cols = [quoted_col(key)]
    output_cols = candidates.columns
    if is_hot_key is not None:
        latest_times = (
            prepare_candidates(df.where(is_hot_key))
            .groupBy(quoted_col(key))
            .agg(F.max(quoted_col(time_col)).alias("_newest"))
        )
        candidates = (
            candidates.join(F.broadcast(latest_times), key, "left")
            .where(F.isnull("_newest") | (quoted_col(time_col) == F.col("_newest")))
            .withColumn("_salt", F.when(F.isnotnull("_newest"), F.spark_partition_id()))
        )
        partition_cols.append(F.col("_salt"))
    ranked = candidates.withColumn(
        "_rank",
        F.rank().over(
            Window.partitionBy(*partition_cols).orderBy(quoted_col(time_col).desc())
        ),
    )
    return require_columns(ranked.where(F.col("_rank") == 1), output_cols)
