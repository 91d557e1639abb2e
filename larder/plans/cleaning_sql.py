"""DuckDB reference queries for the cleaning rules and :mod:`larder.plans.cleaning`.

The functions here are the building blocks of the other ``_sql`` modules. They share no
expressions with the Spark code, so comparing results checks both implementations.
"""

from larder.schema import (
    DETAIL_COLUMNS,
    NUTRIENTS,
    PRODUCT_COLUMNS,
    SILVER_COLUMNS,
    STATE_COLUMNS,
)

PRODUCT_COLUMNS_SQL = ", ".join(PRODUCT_COLUMNS)
SILVER_COLUMNS_SQL = ", ".join(SILVER_COLUMNS)
STATE_COLUMNS_SQL = ", ".join(STATE_COLUMNS)
NUTRIENT_COLUMNS_SQL = ", ".join(NUTRIENTS)

UPPER_BOUNDS = {name: 900 if name == "energy_kcal_100g" else 100 for name in NUTRIENTS}
IN_BOUNDS = " AND ".join(
    f"coalesce({name} BETWEEN 0 AND {upper}, true)"
    for name, upper in UPPER_BOUNDS.items()
)
DETAIL_NULL_COUNT = " + ".join(f"({name} IS NULL)::INT" for name in DETAIL_COLUMNS)
REJECTION_REASON = f"""CASE
    WHEN code IS NULL THEN 'no_code'
    WHEN product_name IS NULL THEN 'no_name'
    WHEN {DETAIL_NULL_COUNT} = 15 THEN 'all_null'
    WHEN NOT ({IN_BOUNDS}) THEN 'outlier'
    WHEN last_modified_t IS NULL THEN 'no_time' END"""
TIEBREAK_ORDER = ", ".join(f"{name} NULLS FIRST" for name in STATE_COLUMNS)

FLAT_SILVER = """(
    SELECT * REPLACE (array_to_string([t FOR t IN ingredients_tags IF t IS NOT NULL], ',') AS ingredients_tags)
    FROM silver_products)"""


def missing(text: str) -> str:
    return (
        f"({text} IS NULL OR lower(trim({text}, ' ')) IN ('', 'unknown', 'n/a', 'na'))"
    )


def present(text: str) -> str:
    return f"CASE WHEN NOT {missing(text)} THEN {text} END"


def seconds(text: str) -> str:
    return rf"TRY_CAST(regexp_extract({text}, '^[\s\v]*([+-]?[0-9]+)(\.[0-9]*)?[\s\v]*$', 1) AS BIGINT)"


def number(text: str) -> str:
    pattern = r"(?i)^[\s\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|[+-]?inf|[+-]?infinity)[\s\v]*$"
    return f"TRY_CAST(regexp_extract({text}, '{pattern}', 1) AS DOUBLE)"


def epoch_to_timestamp(epoch: str) -> str:
    return f"CASE WHEN {epoch} BETWEEN 0 AND 253402300799 THEN make_timestamp({epoch} * 1000000) END"


def parse_tags(text: str) -> str:
    return f"list_transform(string_split({text}, ','), lambda tag: regexp_replace(trim(tag, ' '), '^[a-z][a-z]:', ''))"


def pieces(text: str) -> str:
    return f"list_filter(list_transform(string_split({text}, ','), lambda p: trim(p, ' ')), lambda p: p <> '')"


def typed_products(table: str, read_time: bool = True, also: str = "") -> str:
    """Build SQL for the product columns of ``table``, normalizing missing values to null and parsing numbers."""
    parsers = dict.fromkeys(NUTRIENTS, number) | (
        {"last_modified_t": seconds} if read_time else {}
    )
    columns = ", ".join(
        f"{parsers.get(name, present)(f'raw.{name}')} AS {name}"
        for name in PRODUCT_COLUMNS
    )
    return f"(SELECT {columns}, {also} FROM {table} AS raw)"


def valid_revisions(table: str) -> str:
    return f"""(
        SELECT {SILVER_COLUMNS_SQL} FROM (
            SELECT * REPLACE (
                CASE WHEN regexp_full_match(nutriscore_grade, '[a-eA-E]') THEN lower(nutriscore_grade) END
                    AS nutriscore_grade,
                array_to_string({parse_tags("ingredients_tags")}, ',') AS ingredients_tags)
            FROM {typed_products(table)}
            WHERE code IS NOT NULL AND product_name IS NOT NULL AND last_modified_t IS NOT NULL AND {IN_BOUNDS}))"""


def latest_with_ties(table: str) -> str:
    return f"(FROM {valid_revisions(table)} QUALIFY last_modified_t = max(last_modified_t) OVER (PARTITION BY code))"


def deduplicate_by_keys(cleaned_sql: str, keys: str = "code") -> str:
    row_number = f"row_number() OVER (PARTITION BY {keys} ORDER BY last_modified_t DESC, {TIEBREAK_ORDER})"
    return f"(FROM {cleaned_sql} QUALIFY {row_number} = 1)"


def latest_per_code(table: str) -> str:
    return deduplicate_by_keys(valid_revisions(table))


NORMALIZE_MISSING_SQL = f"""
SELECT {", ".join(f"{present(name)} AS {name}" for name in PRODUCT_COLUMNS)}, ingest_at_t FROM bronze_products"""

NUTRIENT_NUMBERS_SQL = f"""
SELECT code, last_modified_t, {", ".join(f"{number(name)} AS {name}" for name in NUTRIENTS)} FROM bronze_products"""

CAST_NUMBERS_SQL = f"SELECT * REPLACE ({seconds('last_modified_t')} AS last_modified_t) FROM ({NUTRIENT_NUMBERS_SQL})"

CLEAN_REQUIRED_SQL = f"""
SELECT {PRODUCT_COLUMNS_SQL} FROM ({NORMALIZE_MISSING_SQL}) WHERE code IS NOT NULL AND product_name IS NOT NULL"""

CLEAN_ALL_NULL_ROWS_SQL = f"SELECT {PRODUCT_COLUMNS_SQL} FROM ({NORMALIZE_MISSING_SQL}) WHERE {DETAIL_NULL_COUNT} < 15"

CLEAN_OUTLIERS_SQL = f"SELECT * FROM ({NUTRIENT_NUMBERS_SQL}) WHERE {IN_BOUNDS}"

CLEAN_GRADE_SQL = """
SELECT code, last_modified_t, b.nutriscore_grade AS raw_grade,
    CASE WHEN regexp_full_match(b.nutriscore_grade, '[a-eA-E]') THEN lower(b.nutriscore_grade) END AS nutriscore_grade
FROM bronze_products AS b"""

CLEAN_PARSE_TAGS_SQL = f"""
SELECT code, last_modified_t, len(tags)::INT AS n_tags, array_to_string(tags, ',') AS ingredients_tags
FROM (SELECT *, {parse_tags("ingredients_tags")} AS tags FROM ({NORMALIZE_MISSING_SQL}))"""

DEDUPE_LATEST_SQL = f"""
WITH dated AS (
    SELECT * EXCLUDE (ingest_at_t) REPLACE ({seconds("last_modified_t")} AS last_modified_t)
    FROM ({NORMALIZE_MISSING_SQL}))
SELECT * FROM dated
JOIN (SELECT code, max(last_modified_t) AS last_modified_t FROM dated GROUP BY code) USING (code, last_modified_t)"""


def _within_percentile(name: str) -> str:
    upper_bound = f"(SELECT list({name} ORDER BY {name})[(99 * count(*) + 99) // 100] FROM numbers WHERE isfinite({name}))"
    return f"({name} IS NULL OR {name} BETWEEN 0 AND {upper_bound})"


FILTER_OUTLIERS_BY_QUANTILE_SQL = f"""
WITH numbers AS ({NUTRIENT_NUMBERS_SQL})
SELECT * FROM numbers WHERE {" AND ".join(map(_within_percentile, NUTRIENTS))}"""
