"""Hot key detection and skew-aware joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from larder.functions.logic import all_of
from larder.functions.names import quoted_col, columns
from larder.functions.numbers import total
from larder.sources.scratch import materialize_with_metrics

# Approximate row count at which a key is considered hot and split across tasks.
HOT_KEY_ROWS_SETTING = "spark.larder.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Maximum uncompressed size at which a lookup table is broadcast.
BROADCAST_BYTES_SETTING = "spark.larder.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

GROUP_SIZE_COLUMN = "n_in_group"

_SAMPLED_ROWS_PER_HOT_KEY = 40
_HOT_KEYS_PER_PARTITION = 4
_BYTES_PER_FIELD = 16
_MAX_LITERAL_KEYS = 200


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    n_rows: int | None = None,
    hot_rows: int | None = None,
) -> Column | None:
    """Return a predicate that matches rows with hot ``keys`` and is never null, or None if no key is hot.

    Detection uses a sample, so it is approximate. Operators use it only to choose between two
    strategies that both give exact results. At most four keys per shuffle partition are included,
    since any further key fills less than a quarter of an average partition. Pass ``n_rows``, if
    known, to skip the scan for small tables, and ``hot_rows`` to lower the session's threshold.
    """
    threshold = _get_hot_key_threshold(df.sparkSession)
    threshold = min(threshold, hot_rows or threshold)
    if n_rows is not None and n_rows < threshold:
        return None
    sample_threshold = min(threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    key_counts = (
        df.sample(sample_threshold / threshold, seed=0)
        .groupBy(*columns(keys))
        .agg(F.count("*").alias(GROUP_SIZE_COLUMN))
    )
    return _build_hot_key_condition(key_counts, keys, sample_threshold)


def _build_hot_key_condition(
    key_counts: DataFrame, keys: Sequence[str], min_count: int
) -> Column | None:
    """Build the :func:`find_hot_keys` predicate from key counts. A single-column key allows predicate pushdown."""
    key = quoted_col(keys[0]) if len(keys) == 1 else F.xxhash64(*columns(keys))
    ranked_keys = (
        key_counts.where(F.col(GROUP_SIZE_COLUMN) >= min_count)
        .orderBy(F.desc(GROUP_SIZE_COLUMN))
        .select(key)
    )
    hot_keys = [
        value
        for (value,) in ranked_keys.take(
            _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(key_counts.sparkSession)
        )
    ]
    if not hot_keys:
        return None
    in_hot_keys = key.isin([F.lit(value) for value in hot_keys if value is not None])
    return (
        F.isnull(key) | in_hot_keys
        if None in hot_keys
        else F.isnotnull(key) & in_hot_keys
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    is_hot: Column | None,
) -> DataFrame:
    """Join ``skewed_df`` to ``lookup_df``, salting hot keys to spread them across all shuffle partitions.

    ``how`` is inner, left, semi, anti or, for a single join key, full. ``is_hot`` comes from
    :func:`find_hot_keys` on ``skewed_df``. The salt is derived from the row's partition ID, which
    is stable across task retries, and the matching rows of ``lookup_df`` are replicated for
    every salt value.
    """
    if is_hot is None:
        return skewed_df.join(lookup_df, list(keys), how)
    if how == "full" and len(keys) > 1:
        raise ValueError("a salted full join takes a single key")
    n_salts = get_shuffle_partitions(skewed_df.sparkSession)
    is_replicated = is_hot & all_of(map(F.isnotnull, columns(keys)))
    salt = F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
    salted = skewed_df.withColumns({"_salt": salt, "_in_many": F.lit(True)})
    replicated = lookup_df.withColumn(
        "_salt",
        F.explode(
            F.sequence(F.lit(0), F.when(is_replicated, n_salts - 1).otherwise(0))
        ),
    )
    joined = salted.join(replicated, [*keys, "_salt"], how)
    if how == "full":
        # Hot keys are known to exist in ``skewed_df``, so unmatched replicas are salting artifacts. Drop them.
        joined = joined.where(F.isnotnull("_in_many") | ~is_replicated)
    return joined.drop("_salt", "_in_many")


def skew_join(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect hot keys and run :func:`salted_join`. Detection costs an extra scan of ``skewed_df``."""
    return salted_join(skewed_df, lookup_df, keys, how, find_hot_keys(skewed_df, keys))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    having: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to the row count (``n_in_group``) and ``aggregates`` of its groups that satisfy ``having``.

    Unlike a window function, this never shuffles a whole hot group to one task. The groups are already
    counted, so hot key detection needs no sample. ``df`` is read twice and should be materialized.
    """
    threshold = _get_hot_key_threshold(df.sparkSession)
    having = F.lit(True) if having is None else having
    is_large = F.col(GROUP_SIZE_COLUMN) >= threshold
    groups = df.groupBy(*columns(keys)).agg(
        F.count("*").alias(GROUP_SIZE_COLUMN), *aggregates
    )
    groups, metrics = materialize_with_metrics(
        groups.where(having | is_large), n_large=F.count_if(is_large)
    )
    is_hot = (
        _build_hot_key_condition(groups, keys, threshold)
        if metrics["n_large"]
        else None
    )
    return salted_join(df, groups.where(having), keys, how, is_hot)


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per key, materialized and sized once to choose a safe join strategy.

    Small tables use a broadcast join. Larger ones use a shuffle join that salts the other side's hot keys.
    """

    rows: DataFrame
    is_small: bool
    # Metrics collected during materialization: ``n_rows``, ``n_bytes`` and any additional aggregates.
    measured: dict[str, Any]

    @classmethod
    def of(cls, df: DataFrame, **aggregates: Column) -> Self:
        """Materialize ``df`` and collect its estimated size and the named aggregates."""
        row_bytes = F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("long")
        for field in df.schema:
            if not isinstance(field.dataType, NumericType):
                row_bytes += F.coalesce(
                    F.octet_length(quoted_col(field.name).cast("string")), F.lit(0)
                )
        materialized, metrics = materialize_with_metrics(
            df, n_bytes=total(row_bytes), **aggregates
        )
        broadcast_threshold = int(
            df.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        return cls(materialized, metrics["n_bytes"] <= broadcast_threshold, metrics)

    def select(self, *cols: Column | str) -> Self:
        """Return the lookup projected to ``cols``. Its size is not recomputed, so rows must not get much wider."""
        return replace(self, rows=self.rows.select(*cols))

    def renamed(self, *names: str) -> Self:
        """Return the lookup with its columns renamed to ``names``."""
        return replace(self, rows=self.rows.toDF(*names))

    def where(self, condition: Column) -> Self:
        """Return the lookup filtered by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def join_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Return ``df.join(self.rows, keys, how)`` using a broadcast or skew join."""
        if self.is_small:
            return df.join(F.broadcast(self.rows), list(keys), how)
        return skew_join(df, self.rows, keys, how)

    def matches_in(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key exists in this single-column lookup.

        A small key set uses an IN filter instead of a semi join, so Parquet can skip non-matching pages.
        """
        (key,) = self.rows.columns
        if self.is_small and self.measured["n_rows"] <= _MAX_LITERAL_KEYS:
            return df.where(
                quoted_col(key).isin([value for (value,) in self.rows.collect()])
            )
        return self.join_to(df, [key], "semi")


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left.join(right, key)`` where both sides repeat the key, with the pairs of a hub shared among tasks.

    Adaptive execution judges a join by its input, and a hub's is small beside its output. So each
    side of a hub is cut into blocks, and every two blocks are joined on their own. Both tables are
    read twice and should be stored.
    """
    spark = left.sparkSession
    sides = {"_left": left, "_right": right}
    threshold = _get_hot_key_threshold(spark)
    left_counts, right_counts = (
        df.groupBy(quoted_col(key)).agg(F.count("*").alias(name))
        for name, df in sides.items()
    )
    n_blocks = [
        F.ceil(F.col(name) / math.isqrt(threshold)).alias(name) for name in sides
    ]
    is_hot = F.col("_left") >= threshold / F.col("_right")
    hot_keys = Lookup.of(
        left_counts.join(right_counts, key)
        .where(is_hot)
        .select(quoted_col(key), *n_blocks)
    )
    if not hot_keys.measured["n_rows"]:
        return left.join(right, key)

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        return (
            hot_keys.join_to(sides[side], [key], "left")
            .fillna(1, list(sides))
            .withColumn(
                side, F.pmod(F.xxhash64(*columns(sides[side].columns)), F.col(side))
            )
            .withColumn(
                other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
            )
            .repartition(get_shuffle_partitions(spark), quoted_col(key), *sides)
        )

    return (
        assign_tiles("_left", "_right")
        .join(assign_tiles("_right", "_left"), [key, *sides])
        .drop(*sides)
    )


def find_missing_keys(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> Lookup:
    """Return the distinct ``keys`` of ``df`` not in ``reference_df``. Shuffles only keys, deduplicated per task."""
    source_keys, reference_keys = (
        table.select(*columns(keys)).distinct() for table in (df, reference_df)
    )
    return Lookup.of(source_keys.join(reference_keys, list(keys), "anti"))
