"""Upsert by key as a DataFrame operator, for table formats that do not support MERGE."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.names import quoted_col
from larder.operators.columns import require_columns
from larder.operators.skew import GROUP_SIZE_COLUMN, salted_join, with_group_aggregates
from larder.sources.scratch import materialize

ACTION_COLUMN = "merge_action"
PREVIOUS_COLUMN = "previous"
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"
AMBIGUOUS_SOURCE_MESSAGE = "several source rows match the stored key"

# Takes the target and source rows as structs and returns whether to update the target row.
UpdateCondition = Callable[[Column, Column], Column]


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    key: str,
    *,
    replace_if: UpdateCondition | None = None,
    remember: Sequence[str] = (),
    is_hot: Column | None = None,
    is_small: bool = False,
    is_unique: bool = False,
) -> DataFrame:
    """Upsert ``source`` into ``target`` and return the resulting rows, each with its ``merge_action``.

    Matched target rows are overwritten with all source values, subject to ``replace_if`` if given.
    Source rows with a new or null key are inserted. Nothing is deleted, and duplicate keys in the target
    are preserved. The job fails if multiple source rows match a target key, since the result would be
    nondeterministic.

    Updated rows carry the old values of the ``remember`` columns in the struct ``previous``.
    ``is_hot`` marks the target's hot keys (see ``find_hot_keys``); Spark's built-in skew handling does
    not cover full outer joins. Set ``is_small`` if the source was measured to be small enough to
    broadcast, which avoids shuffling the target. Set ``is_unique`` if the source is unique by key to
    skip splitting off duplicates; a source that was just aggregated by that key is then not reshuffled.
    """
    source, excess_rows = (
        (source, None)
        if is_unique
        else _split_excess_duplicates(require_columns(source, target.columns), key)
    )
    keyed_target = target.select(quoted_col(key), F.struct("*").alias("_stored"))
    keyed_source = (
        require_columns(source, target.columns)
        .select(quoted_col(key), F.struct("*").alias("_incoming"))
        .withColumn(
            "_n_incoming", F.count("*").over(Window.partitionBy(quoted_col(key)))
        )
    )
    target_row = F.col("_stored")
    source_row = F.col("_incoming")
    action = (
        F.when(source_row.isNull(), KEPT)
        .when(target_row.isNull(), INSERTED)
        .when(
            F.col("_n_incoming") > 1,
            F.raise_error(
                F.concat_ws(" ", F.lit(AMBIGUOUS_SOURCE_MESSAGE), quoted_col(key))
            ),
        )
        .when(
            replace_if(target_row, source_row) if replace_if else F.lit(True), UPDATED
        )
        .otherwise(KEPT)
    )
    audit_cols = [F.col(ACTION_COLUMN)]
    if remember:
        old_values = F.struct(*(target_row[name].alias(name) for name in remember))
        audit_cols.append(
            F.when(F.col(ACTION_COLUMN) == UPDATED, old_values).alias(PREVIOUS_COLUMN)
        )
    if is_small:
        matched_keys = (
            target.select(quoted_col(key))
            .join(F.broadcast(source.select(quoted_col(key))), key, "semi")
            .distinct()
        )
        joined = keyed_target.join(F.broadcast(keyed_source), key, "left")
        joined = joined.unionByName(
            keyed_source.join(matched_keys, key, "anti"), allowMissingColumns=True
        )
    else:
        joined = salted_join(keyed_target, keyed_source, [key], "full", is_hot)
    merged = (
        joined.withColumn(ACTION_COLUMN, action)
        .withColumn(
            "_row",
            F.when(F.col(ACTION_COLUMN) == KEPT, target_row).otherwise(source_row),
        )
        .select("_row.*", *audit_cols)
    )
    if excess_rows is None:
        return merged
    return merged.unionByName(
        excess_rows.withColumn(ACTION_COLUMN, F.lit(INSERTED)), allowMissingColumns=True
    )


def _split_excess_duplicates(
    source: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``source`` into at most two rows per non-null key and the excess rows, including all null keys.

    Two rows are enough to fail the merge if the key exists in the target. Excess rows can only be
    inserted, so they bypass the join instead of skewing it.
    """
    with_row_ids = materialize(
        source.withColumn("_number", F.monotonically_increasing_id())
    )
    id_bounds = F.array(F.min("_number"), F.max("_number")).alias("_ends")
    with_bounds = with_group_aggregates(
        with_row_ids, [key], id_bounds, having=F.col(GROUP_SIZE_COLUMN) > 2, how="left"
    )
    is_excess = F.isnull(quoted_col(key)) | F.coalesce(
        ~F.array_contains("_ends", F.col("_number")), F.lit(False)
    )
    rows_to_join, excess_rows = (
        require_columns(with_bounds.where(condition), source.columns)
        for condition in (~is_excess, is_excess)
    )
    return rows_to_join, excess_rows
