"""DuckDB SQL batch queries that compute the final results of the :mod:`larder.plans.streams` jobs."""

from larder.plans.cleaning_sql import (
    IN_BOUNDS,
    epoch_to_timestamp,
    missing,
    latest_per_code,
    seconds,
    typed_products,
)

_TIME = seconds("last_modified_t")

DATED_REVISION_ROWS_SQL = f"""
SELECT code, {_TIME} AS last_modified_t, product_name, ingest_at_t
FROM bronze_products WHERE NOT {missing("code")} AND {_TIME} IS NOT NULL"""

STREAM_SILVER_UPSERT_SQL = f"SELECT * FROM {latest_per_code('bronze_products')}"

STREAM_GRADE_BY_COUNTRY_SQL = f"""
SELECT countries_en, nutriscore_grade, count(*) AS n_products FROM ({STREAM_SILVER_UPSERT_SQL}) GROUP BY ALL"""

STREAM_DAILY_QUALITY_SQL = f"""
SELECT ({epoch_to_timestamp("last_modified_t")})::DATE AS modified_day, count(*) AS n_rows,
    count(*) FILTER (code IS NOT NULL AND product_name IS NOT NULL AND {IN_BOUNDS}) AS n_valid,
    n_rows - n_valid AS n_rejected,
    count(*) FILTER (epoch_us(ingest_at_t) - last_modified_t * 1000000 > 691200000000) AS n_late
FROM {typed_products("bronze_products", also="ingest_at_t")}
WHERE last_modified_t BETWEEN 0 AND 253402300799 GROUP BY modified_day"""

STREAM_EDIT_SESSIONS_SQL = f"""
WITH edits AS (
    SELECT last_modified_by, {_TIME} AS t FROM product_dump
    WHERE NOT {missing("last_modified_by")} AND t BETWEEN 0 AND 253402300799
), pauses AS (
    SELECT *, t - lag(t) OVER (PARTITION BY last_modified_by ORDER BY t) AS pause FROM edits
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY last_modified_by ORDER BY t) AS session_no FROM pauses
)
SELECT last_modified_by, min(t) AS start_t, max(t) AS end_t, count(*) AS n_edits
FROM numbered GROUP BY last_modified_by, session_no"""
