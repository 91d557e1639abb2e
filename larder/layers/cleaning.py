"""Validation, cleaning and deduplication rules that turn raw product rows into silver rows.

Tags stay comma-separated strings here, which are cheaper to sort and shuffle than arrays. They
are split by :func:`to_silver`, once the rows to be stored are known.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.logic import all_of
from larder.functions.names import applied
from larder.functions.tags import strip_tags
from larder.operators import clean
from larder.operators.columns import (
    with_columns_no_inline,
    require_columns,
    get_string_columns,
    filter_no_pushdown,
)
from larder.operators.dedupe import first_per_key, latest_per_key
from larder.operators.skew import find_hot_keys
from larder.schema import (
    CODE,
    DETAIL_COLUMNS,
    GRADE,
    GRADES,
    MODIFIED,
    NAME,
    NUTRIENT_BOUNDS,
    NUTRIENTS,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    STATE_COLUMNS,
    TAGS,
)


def cast_raw_columns(raw: DataFrame) -> DataFrame:
    """Cast the timestamp and nutrients to numbers and replace missing-value placeholders with null.

    No row or column is dropped.
    """
    return clean.parse_values(raw, [MODIFIED], NUTRIENTS)


def validation_rules() -> dict[str, Column]:
    """Return the conditions a typed row must satisfy, in evaluation order and keyed by rejection reason."""
    return {
        "no_code": F.isnotnull(CODE),
        "no_name": F.isnotnull(NAME),
        "all_null": clean.any_non_null(DETAIL_COLUMNS),
        "outlier": clean.in_bounds(NUTRIENT_BOUNDS),
        "no_time": F.isnotnull(MODIFIED),
    }


@cache
def is_valid() -> Column:
    """Return whether a typed row passes all :func:`validation_rules`. Never evaluates to null."""
    # The all_null rule is redundant here: a row with a timestamp is never all null.
    return all_of(
        rule for reason, rule in validation_rules().items() if reason != "all_null"
    )


@cache
def rejection_reason() -> Column:
    """Return the reason for the first of the :func:`validation_rules` a typed row fails, or null if it is valid."""
    return F.coalesce(
        *(F.when(~rule, reason) for reason, rule in validation_rules().items())
    )


def validate_rows(raw: DataFrame) -> DataFrame:
    """Validate each raw row and return it in one of two struct columns.

    ``rejected`` holds the original values plus the ``reason``; ``valid`` holds the cleaned values.
    """
    validated = with_columns_no_inline(
        cast_raw_columns(raw.withColumn("_given", F.struct("*"))),
        {"reason": rejection_reason()},
    )
    reason = F.col("reason")
    return with_tags_split(_normalize_grade_and_tags(validated)).select(
        F.when(reason.isNotNull(), F.col("_given").withField("reason", reason)).alias(
            "rejected"
        ),
        F.when(reason.isNull(), F.struct(*SILVER_COLUMNS)).alias("valid"),
    )


def get_valid_revisions(raw: DataFrame) -> DataFrame:
    """Return the raw rows that pass validation, cleaned and projected to the silver columns."""
    return _normalize_grade_and_tags(_filter_valid_rows(raw))


def newest_revisions(raw: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Return the valid revisions with the latest timestamp for each code, including ties.

    Validation runs first, so an older valid revision is chosen over a newer outlier. Pass ``n_rows``
    if the size of ``raw`` is known; small tables then skip hot key detection.
    """
    return _normalize_grade_and_tags(
        latest_per_key(
            raw, CODE, MODIFIED, find_hot_keys(raw, [CODE], n_rows), _filter_valid_rows
        )
    )


def get_latest_revisions(raw: DataFrame) -> DataFrame:
    """Return the single latest valid revision for each code, as required for an upsert."""
    return best_revision(get_valid_revisions(raw))


def best_revision(revisions: DataFrame, keys: Sequence[str] = (CODE,)) -> DataFrame:
    """Deduplicate cleaned rows, keeping the latest per key.

    Ties are broken by the state columns in ascending order, so the result is independent of load order.
    """
    latest_first = [] if MODIFIED in keys else [F.desc(MODIFIED)]
    tiebreakers = [
        _tag_text(revisions) if name == TAGS else name
        for name in STATE_COLUMNS
        if name in revisions.columns
    ]
    return first_per_key(revisions, keys, [*latest_first, *tiebreakers])


def get_ranking_columns(*columns: str) -> tuple[str, ...]:
    """Return the columns that :func:`best_revision` needs to select the correct values for ``columns``.

    Tiebreakers after the last requested column cannot affect those values and need not be shuffled or stored.
    """
    return (
        CODE,
        MODIFIED,
        *STATE_COLUMNS[: max(map(STATE_COLUMNS.index, columns)) + 1],
    )


def to_silver(revisions: DataFrame) -> DataFrame:
    """Conform cleaned rows to the silver schema's column order and types, with tags as an array."""
    return clean.conform_to_schema(with_tags_split(revisions), SILVER_SCHEMA)


def with_tags_split(revisions: DataFrame) -> DataFrame:
    """Split the tags column into an array if it is a comma-separated string."""
    return (
        revisions.withColumn(TAGS, F.split(TAGS, ","))
        if TAGS in get_string_columns(revisions)
        else revisions
    )


def with_tags_joined(silver: DataFrame) -> DataFrame:
    """Convert the tags column to a comma-separated string for flat outputs."""
    return silver.withColumn(TAGS, _tag_text(silver))


def _filter_valid_rows(raw: DataFrame) -> DataFrame:
    return filter_no_pushdown(
        cast_raw_columns(require_columns(raw, SILVER_COLUMNS)), is_valid()
    )


def _normalize_grade_and_tags(df: DataFrame) -> DataFrame:
    return df.transform(clean.restrict_values, GRADE, GRADES).withColumn(
        TAGS, applied(strip_tags, TAGS)
    )


def _tag_text(df: DataFrame) -> Column:
    return F.col(TAGS) if TAGS in get_string_columns(df) else F.array_join(TAGS, ",")
