"""Window functions over groups that may be too large for one task.

A standard window shuffles all rows of a key to one task. To avoid this, rows can first be
range-partitioned into blocks of similar size. Each block is windowed independently, and a summary
with one row per key and block carries lag/lead values and sums across block boundaries. The result
is the same as with a standard window.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from larder.functions.names import columns
from larder.sources.scratch import materialize

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class BlockWindowFunction(ABC):
    """A window function over ``value`` that can be computed block by block."""

    value: Column

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """Apply the function over an ordered window."""

    @abstractmethod
    def carried(self, sort_key: Column, summary_window: WindowSpec) -> Column:
        """Return the per-block aggregate that carries state over from the key's other blocks."""

    @abstractmethod
    def completed(self, block_window: WindowSpec, carry: Column) -> Column:
        """Combine the result over ``block_window`` with ``carry`` to get the result over the whole key."""


class Lag(BlockWindowFunction):
    """The previous row's value, or null for a key's first row."""

    def over(self, window: WindowSpec) -> Column:
        return F.lag(self.value).over(window)

    def carried(self, sort_key: Column, summary_window: WindowSpec) -> Column:
        return F.lag(F.max_by(self.value, sort_key)).over(summary_window)

    def completed(self, block_window: WindowSpec, carry: Column) -> Column:
        return F.when(
            F.lag(F.lit(True)).over(block_window), self.over(block_window)
        ).otherwise(carry)


class Lead(BlockWindowFunction):
    """The next row's value, or null for a key's last row."""

    def over(self, window: WindowSpec) -> Column:
        return F.lead(self.value).over(window)

    def carried(self, sort_key: Column, summary_window: WindowSpec) -> Column:
        return F.lead(F.min_by(self.value, sort_key)).over(summary_window)

    def completed(self, block_window: WindowSpec, carry: Column) -> Column:
        return F.when(
            F.lead(F.lit(True)).over(block_window), self.over(block_window)
        ).otherwise(carry)


class RunningSum(BlockWindowFunction):
    """The cumulative sum up to and including the current row."""

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def carried(self, sort_key: Column, summary_window: WindowSpec) -> Column:
        return F.sum(F.sum(self.value)).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def completed(self, block_window: WindowSpec, carry: Column) -> Column:
        return F.coalesce(
            self.over(block_window) + carry, self.over(block_window), carry
        )


class TotalSum(BlockWindowFunction):
    """The sum over all rows of the key."""

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    def carried(self, sort_key: Column, summary_window: WindowSpec) -> Column:
        return TotalSum(F.sum(self.value)).over(summary_window)

    def completed(self, block_window: WindowSpec, carry: Column) -> Column:
        return carry


def apply_window_functions(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **functions: BlockWindowFunction
) -> DataFrame:
    """Add a column for each named window function, partitioned by ``keys`` and sorted ascending by ``order``.

    ``keys`` must not be null, and ``order`` must uniquely identify a row within a key. If ``rows``
    comes from :func:`assign_range_blocks`, each window partition holds only one block of a key.
    """
    if BLOCK_COLUMN not in rows.columns:
        window = Window.partitionBy(*columns(keys)).orderBy(*columns(order))
        return rows.withColumns(
            {name: function.over(window) for name, function in functions.items()}
        )

    sort_key = F.struct(*columns(order))
    summary_window = Window.partitionBy(*columns(keys)).orderBy(BLOCK_COLUMN)
    carry = F.struct(
        *(
            function.carried(sort_key, summary_window).alias(name)
            for name, function in functions.items()
        )
    )
    summary = rows.groupBy(*columns(keys), BLOCK_COLUMN).agg(carry.alias("_carried"))
    block_window = Window.partitionBy(*columns(keys), BLOCK_COLUMN).orderBy(
        *columns(order)
    )
    output_cols = {
        name: function.completed(block_window, F.col("_carried")[name])
        for name, function in functions.items()
    }
    return (
        rows.join(summary, [*keys, BLOCK_COLUMN])
        .withColumns(output_cols)
        .select(*columns([*rows.columns, *functions]))
    )


def assign_range_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition by ``keys`` and then ``order``, adding a ``_block`` ID that is non-decreasing in that order.

    Range boundaries are sampled, so the result is materialized to ensure that all downstream stages,
    including retries, see the same blocks.
    """
    return materialize(
        rows.repartitionByRange(*columns([*keys, *order])).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )
    )


def split_by_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    is_hot: Column | None,
    reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> list[DataFrame]:
    """Split ``rows`` into one or two inputs for :func:`apply_window_functions`, with each key in exactly one.

    Regular keys are shuffled once for all subsequent windows. Only hot keys incur the cost of blocks.
    ``prepare`` is a row-level transform applied after the split, so the filter can be pushed down to the scan.
    ``reduce`` then runs on both parts; it must not shuffle all rows of a hot key to one task.
    """
    if is_hot is None:
        return [reduce(prepare(rows).repartition(*columns(keys)))]
    regular_rows = reduce(prepare(rows.where(~is_hot)).repartition(*columns(keys)))
    return [
        regular_rows,
        assign_range_blocks(reduce(prepare(rows.where(is_hot))), keys, order),
    ]


def add_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number by ``order`` without moving all rows to a single partition.

    Each sorted block is numbered independently, then broadcast per-block offsets make the numbers consecutive.
    """
    id_cols = {
        output_col: F.monotonically_increasing_id(),
        BLOCK_COLUMN: F.spark_partition_id(),
    }
    blocks = materialize(rows.orderBy(*order).withColumns(id_cols))
    cumulative_count = RunningSum(F.count("*")).over(Window.orderBy(BLOCK_COLUMN))
    offsets = blocks.groupBy(BLOCK_COLUMN).agg(
        (cumulative_count - F.max(output_col)).alias("_shift")
    )
    numbered = blocks.join(F.broadcast(offsets), BLOCK_COLUMN).withColumn(
        output_col, F.col(output_col) + F.col("_shift")
    )
    return numbered.drop(BLOCK_COLUMN, "_shift")
