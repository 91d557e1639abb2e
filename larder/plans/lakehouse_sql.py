"""DuckDB SQL equivalents of the :mod:`larder.plans.lakehouse` jobs. The history query omits commit timestamps."""

from larder.plans.bronze_sql import GROWN_BRONZE_ROWS_SQL, incrementally_loaded_rows
from larder.plans.cleaning_sql import SILVER_COLUMNS_SQL, latest_per_code, seconds
from larder.plans.files_sql import ACCEPTED_RECORDS_SQL
from larder.plans.silver_sql import upsert_into_silver
from larder.schema import BRONZE_SCHEMA, SILVER_SCHEMA

LAKEHOUSE_RUN_SQL = (
    f"SELECT * FROM {latest_per_code(incrementally_loaded_rows(ACCEPTED_RECORDS_SQL))}"
)

_LATEST_AFTER_APPEND = latest_per_code(f"({GROWN_BRONZE_ROWS_SQL})")

LAKEHOUSE_REFRESH_SQL = (
    f"SELECT {SILVER_COLUMNS_SQL} FROM ({upsert_into_silver(_LATEST_AFTER_APPEND)})"
)

SILVER_INCREMENTAL_REFRESH_SQL = f"SELECT * FROM {_LATEST_AFTER_APPEND}"

LAKEHOUSE_ROLLBACK_SQL = f"""
SELECT code, later.* EXCLUDE (code), earlier.last_modified_t AS old_modified_t,
    CASE WHEN later.code IS NULL THEN 'deleted' WHEN earlier IS DISTINCT FROM later THEN 'reverted' ELSE 'kept' END
        AS rollback_action
FROM {latest_per_code("bronze_products")} AS earlier
LEFT JOIN {latest_per_code("(FROM bronze_products WHERE make_timestamp(epoch_us(ingest_at_t))::DATE <> '2025-02-17')")}
    AS later USING (code)"""


def _snapshot_stats(stages: list[str], layer: str, table: str) -> str:
    return f"""
    SELECT unnest({stages}) AS moment, '{layer}' AS layer, count(*) AS n_rows, count(DISTINCT code) AS n_codes,
        max({seconds("last_modified_t::VARCHAR")}) AS max_modified_t
    FROM {table}"""


LAKEHOUSE_RESTART_SQL = " UNION ALL ".join(
    [
        _snapshot_stats(["start", "first_stop"], "bronze", "bronze_products"),
        _snapshot_stats(["second_stop", "end"], "bronze", f"({GROWN_BRONZE_ROWS_SQL})"),
        _snapshot_stats(
            ["start", "first_stop", "second_stop"], "silver", "silver_products"
        ),
        _snapshot_stats(["end"], "silver", f"({LAKEHOUSE_REFRESH_SQL})"),
    ]
)

LAYER_INSPECTION_SQL = " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, '{field.name}' AS col_name, {position} AS column_no,
        '{field.dataType.simpleString()}' AS data_type, count(*) AS n_rows,
        count(*) FILTER ({field.name} IS NULL) AS n_null
    FROM {layer}_products"""
    for layer, schema in (("bronze", BRONZE_SCHEMA), ("silver", SILVER_SCHEMA))
    for position, field in enumerate(schema, start=1)
)

_MONTH = "date_trunc('month', make_timestamp(epoch_us(ingest_at_t)))::DATE"

_MONTHS = f"""(
    SELECT load_month, (row_number() OVER (ORDER BY load_month) - 1)::INT AS version_no, count(*) AS n_loaded
    FROM (SELECT {_MONTH} AS load_month FROM bronze_products) GROUP BY load_month)"""

SILVER_TIME_TRAVEL_SQL = f"""
SELECT version_no, code, last_modified_t, product_name, nutriscore_grade, sugars_100g
FROM {_MONTHS} AS months, LATERAL {latest_per_code(f"(FROM bronze_products WHERE {_MONTH} <= months.load_month)")}"""

MONTHLY_VERSIONS_SQL = f"""
SELECT 'bronze' AS layer, version_no, CASE version_no WHEN 0 THEN 'create' ELSE 'append' END AS operation_name,
    load_month, n_loaded AS n_inserted, 0::BIGINT AS n_updated,
    (sum(n_loaded) OVER (ORDER BY version_no))::BIGINT AS n_rows
FROM {_MONTHS}
UNION ALL
SELECT 'silver', version_no, CASE version_no WHEN 0 THEN 'create' ELSE 'merge' END, load_month,
    count(code) - lag(count(code), 1, 0) OVER (ORDER BY version_no),
    lag(count(code), 1, 0) OVER (ORDER BY version_no), count(code)
FROM {_MONTHS} LEFT JOIN ({SILVER_TIME_TRAVEL_SQL}) USING (version_no)
GROUP BY version_no, load_month"""
