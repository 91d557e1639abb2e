"""Repair rows whose fields were shifted one column to the right by an extra field.

Expected column positions are learned from the dump itself. Each value is reduced to a signature:
its first list item, or a shared marker for numbers. A signature is expected in the columns where
it is frequent. A field that is expected in the column to its left but not in its own votes for a
shift, and the reverse votes against. The repair starts at the column with the highest cumulative score.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.names import applied, columns
from larder.functions.text import is_missing
from larder.schema import NAME, PRODUCT_COLUMNS

# Shifts occur within these columns. The preceding code and timestamp identify the row and are never modified.
SHIFTABLE_COLUMNS = PRODUCT_COLUMNS[PRODUCT_COLUMNS.index(NAME) :]

# A signature is learned only if it reaches both this share of rows and this count in some column, bounding cardinality.
_MIN_COMMON_SHARE = 1 / 5_000
_MIN_COMMON_ROWS = 10
# It is expected wherever it reaches this share of its peak count, so junk common to all columns never looks shifted.
_MIN_POSITION_SHARE = 0.1
# A repair that overwrites a value needs more than a single vote.
_OVERWRITE_PENALTY = 0.5

_MISSING, _NUMBER = 0, 1


def repair_shifted_rows(
    dump_df: DataFrame, column_names: Sequence[str] = SHIFTABLE_COLUMNS
) -> DataFrame:
    """Return all rows with shifted fields realigned and ``repaired_from`` naming the first restored column.

    ``column_names`` lists the columns in shift order. The original last value is lost, so a repaired
    row has null in the last column. Rows that need no repair have a null ``repaired_from``.
    """
    fields = columns(column_names)
    shift_start = F.col("_first_restored")
    find_shift_start = _build_shift_detector(
        _learn_expected_positions(dump_df, fields).toArrow(), len(fields)
    )
    signatures = F.array(*(applied(_value_signature, name) for name in column_names))
    hashes = F.array(*map(F.xxhash64, fields))
    flagged_df = dump_df.withColumn(
        "_first_restored", find_shift_start(signatures, hashes)
    )
    realigned_columns = {
        name: F.when(shift_start <= position, next_field).otherwise(fields[position])
        for position, (name, next_field) in enumerate(
            zip(column_names, [*fields[1:], F.lit(None)])
        )
    }
    repaired_from = F.get(F.lit(list(column_names)), shift_start)
    return flagged_df.withColumns(realigned_columns).select(
        *columns(dump_df.columns), repaired_from.alias("repaired_from")
    )


def _value_signature(text: Column) -> Column:
    """Hash a value's first list item. Missing values share one signature and numbers share another."""
    first_item = F.trim(F.substring_index(text, ",", 1))
    is_number = F.contains(F.lit("0123456789+-."), F.substring(F.ltrim(text), 1, 1))
    return (
        F.when(is_missing(text), _MISSING)
        .when(is_number, _NUMBER)
        .otherwise(F.xxhash64(first_item))
    )


def _learn_expected_positions(
    dump_df: DataFrame, fields: Sequence[Column]
) -> DataFrame:
    """Return frequent signatures (``kind``) and their expected positions (``place``). The result size is bounded."""
    count = F.col("count")
    max_count = F.col("greatest_count")
    common_threshold = max(_MIN_COMMON_ROWS, dump_df.count() * _MIN_COMMON_SHARE)
    return (
        dump_df.select(F.posexplode(F.array(*fields)).alias("place", "value"))
        .groupBy(_value_signature(F.col("value")).alias("kind"), "place")
        .count()
        .where(count >= _MIN_POSITION_SHARE * common_threshold)
        .withColumn("greatest_count", F.max(count).over(Window.partitionBy("kind")))
        .where(
            (max_count >= common_threshold) & (count >= _MIN_POSITION_SHARE * max_count)
        )
        .select("kind", "place")
    )


def _build_shift_detector(
    expected_positions: pa.Table, n_fields: int
) -> Callable[[Column, Column], Column]:
    """Build a UDF that maps a row's signatures and value hashes to the first position to restore, or null."""
    known_signatures = pc.unique(expected_positions["kind"])
    # The last row represents unknown signatures.
    is_expected = np.zeros((len(known_signatures) + 1, n_fields), np.int8)
    is_expected[
        pc.index_in(expected_positions["kind"], known_signatures).to_numpy(),
        expected_positions["place"].to_numpy(),
    ] = 1
    positions = np.arange(1, n_fields)

    @F.arrow_udf("int")
    def find_shift_start(row_signatures: pa.Array, row_hashes: pa.Array) -> pa.Array:
        flattened = (
            row_signatures.flatten(),
            row_hashes.flatten(),
            pc.index_in(row_signatures.flatten(), known_signatures).fill_null(-1),
        )
        signatures, hashes, indices = (
            values.to_numpy().reshape(-1, n_fields) for values in flattened
        )
        matches_current = is_expected[indices[:, 1:], positions]
        matches_left = is_expected[indices[:, 1:], positions - 1]
        is_present = signatures != _MISSING
        equals_left = hashes[:, 1:] == hashes[:, :-1]
        is_duplicate = equals_left & (signatures[:, 1:] != _NUMBER)
        votes = is_present[:, 1:] * np.where(
            matches_current, matches_left - 1, matches_left | is_duplicate
        )
        overwrites = is_present[:, :-1] & ~equals_left
        # Accumulate from right to left so that ties resolve to the shortest repair.
        scores = (
            np.cumsum(votes[:, ::-1], axis=1) - _OVERWRITE_PENALTY * overwrites[:, ::-1]
        )
        return pa.array(
            n_fields - 2 - scores.argmax(axis=1),
            pa.int32(),
            mask=scores.max(axis=1) < 1,
        )

    return find_shift_start
