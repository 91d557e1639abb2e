"""DuckDB reference queries for :mod:`larder.plans.files`."""

from larder.plans.cleaning_sql import PRODUCT_COLUMNS_SQL
from larder.schema import HEADER_ALIASES, PRODUCT_COLUMNS

_REQUIRED_HEADERS = {name: HEADER_ALIASES.get(name, name) for name in PRODUCT_COLUMNS}
_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^\t\n]*'

PARSED_FILES_SQL = rf"""
SELECT file_id, dump_date, coalesce(records[1], []) AS header, records[2:] AS body,
    list_sort(list_filter({list(_REQUIRED_HEADERS.values())}, lambda name: NOT list_contains(header, name))) AS lacking
FROM (
    SELECT file_id, dump_date, [
        [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || chr(9), '({_FIELD_PATTERN})\t', 1)
        ]
        FOR line IN regexp_extract_all(file_text || chr(10), '((?:{_FIELD_PATTERN})(?:\t(?:{_FIELD_PATTERN}))*)\n', 1)
        IF line <> ''
    ] AS records
    FROM dump_files)"""

_FIELDS_BY_HEADER = ", ".join(
    f"nullif(fields[list_position(header, '{header}')], '') AS {name}"
    for name, header in _REQUIRED_HEADERS.items()
)

ACCEPTED_RECORDS_SQL = f"""
SELECT file_id, dump_date, {_FIELDS_BY_HEADER}
FROM (SELECT file_id, dump_date, header, unnest(body) AS fields FROM ({PARSED_FILES_SQL}) WHERE lacking = [])"""

DUMP_TO_CACHE_SQL = (
    f"SELECT file_id, {PRODUCT_COLUMNS_SQL} FROM ({ACCEPTED_RECORDS_SQL})"
)

CACHE_REFRESH_SQL = f"""
SELECT file_id,
    CASE WHEN cached_at IS NULL THEN 'build' WHEN modified_at > cached_at THEN 'rebuild' ELSE 'keep' END
        AS cache_action,
    CASE WHEN cache_action = 'keep' THEN 0 ELSE coalesce(n, 0) END AS n_rows_written
FROM dump_files
FULL JOIN cache_entries USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS n FROM ({ACCEPTED_RECORDS_SQL}) GROUP BY ALL) USING (file_id)"""

DUMP_FILE_AUDIT_SQL = f"""
SELECT file_id, len(header)::INT AS n_columns, coalesce(array_to_string(lacking, ','), '') AS missing_columns,
    lacking = [] AS is_accepted, len(body) AS n_records,
    len(list_filter(body, lambda fields: len(fields) < len(header))) AS n_short,
    len(list_filter(body, lambda fields: len(fields) > len(header))) AS n_long,
    len(list_filter(body, lambda fields: contains(array_to_string(fields, ''), chr(10)))) AS n_multiline
FROM ({PARSED_FILES_SQL})"""
