"""DuckDB SQL equivalents of the :mod:`larder.plans.quality` reports."""

from larder.plans.cleaning_sql import (
    IN_BOUNDS,
    DETAIL_NULL_COUNT,
    NUTRIENT_NUMBERS_SQL,
    PRODUCT_COLUMNS_SQL,
    REJECTION_REASON,
    UPPER_BOUNDS,
    missing,
    number,
    present,
    seconds,
    typed_products,
)
from larder.schema import NUTRIENTS, SILVER_COLUMNS

SILVER_STAGE_COUNTS_SQL = f"""
WITH stage0 AS {typed_products("bronze_products")},
    stage1 AS (FROM stage0 WHERE code IS NOT NULL AND product_name IS NOT NULL),
    stage2 AS (FROM stage1 WHERE {DETAIL_NULL_COUNT} < 15),
    stage3 AS (FROM stage2 WHERE {IN_BOUNDS}),
    stage4 AS (FROM stage3 WHERE last_modified_t IS NOT NULL),
    stage5 AS (FROM stage4 QUALIFY last_modified_t = max(last_modified_t) OVER (PARTITION BY code))
""" + " UNION ALL ".join(
    f"""
    SELECT {stage_no} AS stage_no, '{stage_name}' AS stage_name, (SELECT count(*) FROM stage{stage_no - 1}) AS rows_in,
        count(*) AS rows_out, count(DISTINCT code) AS codes_out
    FROM stage{stage_no}"""
    for stage_no, stage_name in enumerate(
        ["required", "all_null", "outliers", "has_time", "newest"], start=1
    )
)

_IS_UNPARSEABLE = {
    "last_modified_t": f"{seconds('last_modified_t')} IS NULL",
    "nutriscore_grade": "NOT regexp_full_match(nutriscore_grade, '[a-eA-E]')",
    **{name: f"{number(name)} IS NULL" for name in NUTRIENTS},
}

DUMP_SCHEMA_CHECK_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS col_name, col_name IN ('code', 'last_modified_t', 'product_name') AS is_required,
        count(*) FILTER ({missing(name)}) AS n_missing,
        count(*) FILTER (NOT {missing(name)} AND {_IS_UNPARSEABLE.get(name, "false")}) AS n_invalid,
        n_invalid + n_missing * is_required::INT AS n_violations, n_violations = 0 AS passes
    FROM product_dump""" for name in SILVER_COLUMNS)


def _only_out_of_bounds(nutrient: str) -> str:
    return " AND ".join(
        f"coalesce({name} BETWEEN 0 AND {upper}, true) = {name != nutrient}"
        for name, upper in UPPER_BOUNDS.items()
    )


OUTLIER_REPORT_SQL = f"WITH numbers AS ({NUTRIENT_NUMBERS_SQL})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS nutrient, {upper} AS upper_bound, count({name}) AS n_values,
        count(*) FILTER ({name} < 0) AS n_below, count(*) FILTER ({name} > {upper} AND NOT isnan({name})) AS n_above,
        count(*) FILTER (isnan({name})) AS n_nan, count(*) FILTER ({_only_out_of_bounds(name)}) AS n_sole_cause
    FROM numbers""" for name, upper in UPPER_BOUNDS.items()
)

NUTRITION_CONSISTENCY_AUDIT_SQL = """
SELECT code, last_modified_t, 'sugars_over_carbohydrates' AS rule_name FROM silver_products
WHERE sugars_100g > carbohydrates_100g
UNION ALL
SELECT code, last_modified_t, 'saturated_over_fat' FROM silver_products WHERE saturated_fat_100g > fat_100g
UNION ALL
SELECT code, last_modified_t, 'over_100g' FROM silver_products
WHERE round(fat_100g + carbohydrates_100g + proteins_100g + salt_100g, 6) > 100
UNION ALL
SELECT code, last_modified_t, 'energy_mismatch' FROM silver_products
WHERE round(abs(energy_kcal_100g - (9 * fat_100g + 4 * carbohydrates_100g + 4 * proteins_100g)), 6) > 50"""

BULK_EDIT_TIMES_SQL = f"""
SELECT modified_t, count(*) AS n_rows, count(DISTINCT code) AS n_codes, count(*) / sum(count(*)) OVER () AS row_share
FROM (SELECT code, {seconds("last_modified_t")} AS modified_t FROM product_dump)
WHERE modified_t IS NOT NULL
GROUP BY modified_t QUALIFY n_rows >= 2 AND n_rows * 1000 >= sum(count(*)) OVER ()"""

LOAD_NULL_DRIFT_SQL = f"""
WITH counts AS (
    SELECT ingest_at_t, col_name, count(*) AS n_rows, count(*) FILTER ({missing("content")}) AS n_missing
    FROM bronze_products UNPIVOT INCLUDE NULLS (content FOR col_name IN ({PRODUCT_COLUMNS_SQL})) GROUP BY ALL)
SELECT *, n_missing / n_rows AS null_rate, lag(n_missing / n_rows) OVER loads AS previous_rate,
    coalesce(
        10 * abs(n_missing::HUGEINT * lag(n_rows) OVER loads - n_rows::HUGEINT * lag(n_missing) OVER loads)
            > n_rows::HUGEINT * lag(n_rows) OVER loads,
        false) AS has_drifted
FROM counts WINDOW loads AS (PARTITION BY col_name ORDER BY ingest_at_t)"""

BARCODE_AUDIT_SQL = f"""
SELECT CASE
        WHEN {missing("code")} THEN 'missing'
        WHEN NOT regexp_full_match(code, '[0-9]+') THEN 'not_digits'
        WHEN length(code) NOT IN (8, 12, 13, 14) THEN 'odd_length'
        WHEN trim(code[3:-2], '0') = '' THEN 'placeholder'
        WHEN code[-1]::INT = (1000 - list_sum([
            code[-1 - n]::INT * CASE n % 2 WHEN 1 THEN 3 ELSE 1 END FOR n IN range(1, length(code))])) % 10 THEN 'valid'
        ELSE 'bad_check_digit' END AS barcode_status,
    count(*) AS n_rows, count(DISTINCT code) AS n_codes, min(code) AS example_code
FROM product_dump GROUP BY barcode_status"""

_REASONS = ("no_code", "no_name", "all_null", "outlier", "no_time")

EDITOR_REJECTIONS_SQL = f"""
SELECT editor AS last_modified_by, count(*) AS n_rows, count(reason) AS n_rejected,
    n_rejected / n_rows AS rejected_share,
    {", ".join(f"count(*) FILTER (reason = '{reason}') AS n_{reason}" for reason in _REASONS)}
FROM (
    SELECT editor, {REJECTION_REASON} AS reason
    FROM {typed_products("product_dump", also=f"{present('last_modified_by')} AS editor")})
GROUP BY editor"""
