"""DuckDB SQL equivalents of the :mod:`larder.plans.history` jobs, with exact counts for the growth estimates."""

from larder.plans.cleaning_sql import (
    STATE_COLUMNS_SQL,
    deduplicate_by_keys,
    present,
    valid_revisions,
)

_TIMELINE = deduplicate_by_keys(
    valid_revisions("bronze_products"), "code, last_modified_t"
)
_REVISION_WINDOW = "OVER (PARTITION BY code ORDER BY last_modified_t)"

PRODUCT_HISTORY_SQL = f"""
SELECT code, row_number() {_REVISION_WINDOW} AS version_no, last_modified_t AS valid_from_t,
    lead(last_modified_t) {_REVISION_WINDOW} AS valid_to_t, valid_to_t IS NULL AS is_current,
    product_name, nutriscore_grade, sugars_100g
FROM (FROM {_TIMELINE} QUALIFY struct_pack({STATE_COLUMNS_SQL}) IS DISTINCT FROM lag(struct_pack({STATE_COLUMNS_SQL})) {_REVISION_WINDOW})"""

GRADE_TRANSITIONS_SQL = f"""
SELECT from_grade, to_grade, count(*) AS n_steps, count(DISTINCT code) AS n_codes
FROM (
    SELECT code, lag(nutriscore_grade) {_REVISION_WINDOW} AS from_grade, nutriscore_grade AS to_grade
    FROM {_TIMELINE} QUALIFY row_number() {_REVISION_WINDOW} > 1)
GROUP BY ALL"""

RECIPE_CHANGES_SQL = f"""
WITH recipes AS (
    SELECT code, last_modified_t, list_filter(string_split(ingredients_tags, ','), lambda tag: tag <> '') AS later
    FROM {_TIMELINE} WHERE len(later) > 0
), steps AS (
    SELECT *, lag(later) {_REVISION_WINDOW} AS earlier, lag(last_modified_t) {_REVISION_WINDOW} AS previous_modified_t FROM recipes
)
SELECT code, last_modified_t, ingredient, previous_modified_t,
    CASE WHEN list_contains(later, ingredient) THEN 'added' ELSE 'removed' END AS change_type
FROM (SELECT *, unnest(list_distinct(later || earlier)) AS ingredient FROM steps WHERE earlier IS NOT NULL)
WHERE list_contains(later, ingredient) <> list_contains(earlier, ingredient)"""

EXACT_CATALOGUE_GROWTH_SQL = f"""
SELECT ingest_at_t, count(*) AS n_rows, count(DISTINCT known) AS n_codes,
    sum(count(DISTINCT known) FILTER (ingest_at_t = first_seen)) OVER (ORDER BY ingest_at_t) AS n_codes_so_far
FROM (
    SELECT ingest_at_t, {present("code")} AS known, min(ingest_at_t) OVER (PARTITION BY code) AS first_seen
    FROM bronze_products)
GROUP BY ingest_at_t"""
