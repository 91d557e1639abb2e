"""DuckDB reference queries for the jobs in :mod:`larder.plans.explore` with exact, deterministic results."""

from larder.plans.cleaning_sql import (
    IN_BOUNDS,
    DETAIL_NULL_COUNT,
    epoch_to_timestamp,
    missing,
    seconds,
    typed_products,
)

_TIME = seconds("last_modified_t")

NAMED_DUMP_ROWS_SQL = f"""
SELECT * FROM {typed_products("product_dump", read_time=False)} WHERE code IS NOT NULL AND product_name IS NOT NULL"""

_IN_BOUNDS_ROWS = f"(FROM ({NAMED_DUMP_ROWS_SQL}) WHERE {IN_BOUNDS})"

EXPLORE_CLEAN_DUMP_SQL = (
    f"SELECT * FROM {_IN_BOUNDS_ROWS} WHERE {DETAIL_NULL_COUNT} < 15"
)

_CLEANED = f"({EXPLORE_CLEAN_DUMP_SQL})"
_DATES = ", ".join(
    f"strftime({agg}({epoch_to_timestamp(_TIME)}), '%Y-%m-%d %H:%M:%S') AS {agg}_date"
    for agg in ("min", "max")
)

EXPLORE_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM (DESCRIBE product_dump))::INT AS n_columns,
    (SELECT count(*) FROM (DESCRIBE product_dump) WHERE contains(column_name, '100g'))::INT AS n_nutrient_columns,
    (SELECT count(*) FROM product_dump) AS n_rows, count(*) AS n_clean_rows, count(DISTINCT code) AS n_codes,
    n_clean_rows - n_codes AS n_duplicate_rows, n_duplicate_rows / nullif(n_clean_rows, 0) AS duplicate_share, {_DATES}
FROM {_CLEANED}"""

PROFILE_TIME_RANGE_SQL = f"SELECT {_DATES} FROM {_CLEANED}"

PROFILE_NULL_RATES_SQL = f"""
SELECT column_name AS col_name, contains(column_name, '100g') AS is_nutrient,
    count(name) FILTER ({missing("content")}) AS n_missing,
    ((200 * n_missing + count(name)) // nullif(2 * count(name), 0)) / 100 AS null_rate
FROM (DESCRIBE product_dump)
LEFT JOIN (FROM product_dump UNPIVOT INCLUDE NULLS (content FOR name IN (COLUMNS(*)))) ON name = column_name
GROUP BY column_name"""

PROFILE_ROW_NULLS_SQL = f"""
SELECT null_count, round(null_count / 15, 2) AS null_perc, count(*) AS n_rows, null_count < 15 AS is_kept
FROM (SELECT {DETAIL_NULL_COUNT} AS null_count FROM {_IN_BOUNDS_ROWS}) GROUP BY null_count"""

PROFILE_DISTINCT_COUNTS_SQL = f"WITH cleaned AS {_CLEANED}" + " UNION ALL ".join(
    f"SELECT '{name}' AS col_name, count(DISTINCT {name}) AS n_distinct FROM cleaned"
    for name in (
        "categories_en",
        "labels_en",
        "countries_en",
        "nutriscore_grade",
        "ingredients_tags",
        "food_groups_en",
    )
)

PROFILE_GRADE_COUNTS_SQL = (
    f"SELECT nutriscore_grade, count(*) AS n_rows FROM {_CLEANED} GROUP BY ALL"
)

PROFILE_TOP_VALUES_SQL = f"""
SELECT col_name,
    row_number() OVER (PARTITION BY col_name ORDER BY count(*) DESC, col_value NULLS FIRST)::INT AS rank_no,
    col_value, count(*) AS n_rows
FROM {_CLEANED} UNPIVOT INCLUDE NULLS (col_value FOR col_name IN (categories_en, brands))
GROUP BY col_name, col_value QUALIFY rank_no <= 10"""

PROFILE_YEAR_HISTOGRAM_SQL = f"""
SELECT year({epoch_to_timestamp(_TIME)})::INT AS modified_year, count(*) AS n_rows FROM {_CLEANED} GROUP BY ALL"""

AUDIT_DUPLICATE_CODES_SQL = f"""
SELECT code, count(*) AS count_dup, min({_TIME}) AS oldest_t, max({_TIME}) AS latest_t,
    row_number() OVER (ORDER BY count(*) DESC, code)::INT AS rank_no
FROM {_CLEANED} GROUP BY code HAVING count(*) > 1 QUALIFY rank_no <= 10"""
