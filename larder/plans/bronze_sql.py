"""DuckDB reference queries for :mod:`larder.plans.bronze`. The initial and incremental loads omit ingestion time."""

from larder.plans.cleaning_sql import (
    PRODUCT_COLUMNS_SQL,
    epoch_to_timestamp,
    missing,
    seconds,
)
from larder.plans.files_sql import PARSED_FILES_SQL
from larder.schema import PRODUCT_COLUMNS

_TIME = seconds("last_modified_t")

BRONZE_HIGH_WATER_MARK_SQL = f"SELECT max({_TIME}) AS mark FROM bronze_products"

FIRST_LOAD_ROWS_SQL = f"SELECT {PRODUCT_COLUMNS_SQL} FROM product_dump"

GROWN_BRONZE_ROWS_SQL = f"""
SELECT {PRODUCT_COLUMNS_SQL}, false AS is_new FROM bronze_products
UNION ALL
SELECT {PRODUCT_COLUMNS_SQL}, true FROM product_dump
WHERE ({BRONZE_HIGH_WATER_MARK_SQL}) IS NULL OR {_TIME} > ({BRONZE_HIGH_WATER_MARK_SQL})"""

BRONZE_GUARDED_LOAD_SQL = f"""
SELECT {PRODUCT_COLUMNS_SQL}, coalesce({_TIME} > epoch(now()) + 86400, false) AS is_held_back FROM product_dump
WHERE is_held_back OR ({BRONZE_HIGH_WATER_MARK_SQL}) IS NULL OR {_TIME} > ({BRONZE_HIGH_WATER_MARK_SQL})"""

BRONZE_BACKFILL_MISSED_SQL = f"""
SELECT {PRODUCT_COLUMNS_SQL}
FROM (SELECT *, {_TIME} AS t FROM product_dump)
ANTI JOIN (SELECT code, {_TIME} AS t FROM bronze_products) USING (code, t)
WHERE NOT {missing("code")} AND t <= ({BRONZE_HIGH_WATER_MARK_SQL})"""

BRONZE_COMPACT_SQL = f"""
SELECT {PRODUCT_COLUMNS_SQL}, min(ingest_at_t) AS ingest_at_t, count(*) AS n_copies, year({epoch_to_timestamp(_TIME)})::INT AS modified_year
FROM bronze_products GROUP BY {PRODUCT_COLUMNS_SQL}"""


def incrementally_loaded_rows(records_sql: str) -> str:
    """Build SQL for rows above the high-water mark: the maximum of all earlier deliveries, as skipped rows never exceed it."""
    return f"""(
    SELECT * EXCLUDE (t, mark) FROM (
        SELECT *, {_TIME} AS t,
            max(t) OVER (ORDER BY dump_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mark
        FROM ({records_sql}))
    WHERE mark IS NULL OR t > mark)"""


_WIDE_FIELDS = ", ".join(
    f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
    for name in (
        *PRODUCT_COLUMNS,
        "url",
        "creator",
        "created_t",
        "quantity",
        "ingredients_text",
        "fiber_100g",
    )
)

_WIDE_RECORDS = f"""
SELECT file_id, dump_date, {_WIDE_FIELDS}
FROM (
    SELECT file_id, dump_date, [replace(name, '-', '_') FOR name IN header] AS names, unnest(body) AS fields
    FROM ({PARSED_FILES_SQL}) WHERE lacking = [])"""

BRONZE_SCHEMA_EVOLUTION_SQL = (
    f"SELECT * FROM {incrementally_loaded_rows(_WIDE_RECORDS)}"
)
