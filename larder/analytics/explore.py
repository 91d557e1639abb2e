"""Exploratory profiling of a wide raw dump, for use before cleaning rules are defined."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import parse_long, rounded_share, total
from larder.functions.tags import strip_tags
from larder.functions.times import valid_epoch_or_null, utc_text
from larder.operators import clean
from larder.operators.columns import (
    with_columns_no_inline,
    require_columns,
    filter_no_pushdown,
)
from larder.operators.profile import approx_quantiles
from larder.schema import (
    NUTRIENT_COLUMN_MARKER,
    CODE,
    DETAIL_COLUMNS,
    IDENTITY_COLUMNS,
    MODIFIED,
    NUTRIENT_BOUNDS,
    NUTRIENTS,
    PRODUCT_COLUMNS,
    TAGS,
)


def get_per_100g_columns(dump: DataFrame) -> list[str]:
    """Return the columns whose names indicate an amount per 100 g."""
    return [name for name in dump.columns if NUTRIENT_COLUMN_MARKER in name]


def clean_dump(dump: DataFrame) -> DataFrame:
    """Lightly clean a dump for profiling: cast nutrients to numbers and keep named, in-bounds, non-empty rows.

    Unlike silver, this keeps duplicates and leaves timestamps, grades and tags as raw strings so they can be profiled.
    """
    return filter_no_pushdown(_parse_dump(dump), _is_clean())


def report(dump: DataFrame) -> DataFrame:
    """Return a one-row, single-scan summary: dump size, and :func:`clean_dump` rows, codes, duplicates and time range."""
    # Rows dropped by cleaning are counted under a null code.
    keyed = _parse_dump(dump).select(
        F.when(_is_clean(), F.col(CODE)).alias(CODE), MODIFIED
    )
    epoch_seconds = valid_epoch_or_null(F.col(MODIFIED))
    per_code = (
        with_columns_no_inline(keyed, {MODIFIED: parse_long(F.col(MODIFIED))})
        .groupBy(CODE)
        .agg(
            F.count("*").alias("n"),
            F.min(epoch_seconds).alias("earliest"),
            F.max(epoch_seconds).alias("latest"),
        )
    )

    def when_clean(name: str) -> Column:
        return F.when(F.isnotnull(CODE), F.col(name))

    n_clean_rows = total(when_clean("n"))
    n_codes = F.count(CODE)
    return per_code.agg(
        F.lit(len(dump.columns)).alias("n_columns"),
        F.lit(len(get_per_100g_columns(dump))).alias("n_nutrient_columns"),
        total("n").alias("n_rows"),
        n_clean_rows.alias("n_clean_rows"),
        n_codes.alias("n_codes"),
        (n_clean_rows - n_codes).alias("n_duplicate_rows"),
        F.try_divide(n_clean_rows - n_codes, n_clean_rows).alias("duplicate_share"),
        utc_text(F.min(when_clean("earliest"))).alias("min_date"),
        utc_text(F.max(when_clean("latest"))).alias("max_date"),
    )


def row_nulls(dump: DataFrame) -> DataFrame:
    """Count plausible rows by number of null detail columns, and flag whether the empty-row filter keeps them."""
    null_share = rounded_share(F.col("null_count"), F.lit(len(DETAIL_COLUMNS)))
    return (
        filter_no_pushdown(_parse_dump(dump), _is_plausible())
        .groupBy(clean.null_count(DETAIL_COLUMNS).alias("null_count"))
        .agg(F.count("*").alias("n_rows"))
        .select(
            "null_count",
            null_share.alias("null_perc"),
            "n_rows",
            (null_share < 1).alias("is_kept"),
        )
    )


def compute_nutrient_quantiles(
    dump: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate quantiles of each nutrient, including outliers, to help choose bounds."""
    identified = filter_no_pushdown(
        _parse_dump(dump), clean.all_non_empty(IDENTITY_COLUMNS)
    )
    return approx_quantiles(identified, NUTRIENTS, percentiles).withColumnRenamed(
        "col_name", "nutrient"
    )


def preview_ingredients(dump: DataFrame, n: int = 10) -> DataFrame:
    """Return ``n`` arbitrary raw tag lists alongside their parsed form."""
    tagged = clean_dump(dump).where(F.isnotnull(TAGS))
    return tagged.select(
        CODE, TAGS, strip_tags(F.col(TAGS)).alias("parsed_tags")
    ).limit(n)


def _parse_dump(dump: DataFrame) -> DataFrame:
    return clean.parse_values(require_columns(dump, PRODUCT_COLUMNS), doubles=NUTRIENTS)


def _is_plausible() -> Column:
    return clean.all_non_empty(IDENTITY_COLUMNS) & clean.in_bounds(NUTRIENT_BOUNDS)


@cache
def _is_clean() -> Column:
    return _is_plausible() & clean.any_non_null(DETAIL_COLUMNS)
