"""DuckDB SQL equivalents of the :mod:`larder.plans.silver` jobs."""

from larder.plans.cleaning_sql import (
    FLAT_SILVER,
    REJECTION_REASON,
    deduplicate_by_keys,
    latest_with_ties,
    latest_per_code,
    typed_products,
)
from larder.schema import SILVER_COLUMNS


def upsert_into_silver(source: str, update_condition: str = "true") -> str:
    """Build a query for the result of upserting ``source`` into ``silver_products``.

    ``update_condition`` can reference the ``stored`` (target) and ``incoming`` (source) aliases.
    """
    return f"""
    WITH incoming AS {source}, stored AS {FLAT_SILVER}
    SELECT incoming.*, 'updated' AS merge_action
    FROM stored JOIN incoming ON stored.code = incoming.code AND {update_condition}
    UNION ALL
    SELECT *, 'kept' FROM stored ANTI JOIN incoming ON stored.code = incoming.code AND {update_condition}
    UNION ALL
    SELECT *, 'inserted' FROM incoming ANTI JOIN stored USING (code)"""


SILVER_BUILD_SQL = f"SELECT * FROM {latest_with_ties('bronze_products')}"

SILVER_ONE_PER_CODE_SQL = f"SELECT * FROM {latest_per_code('bronze_products')}"

SILVER_MERGE_SQL = upsert_into_silver(latest_per_code("bronze_products"))

SILVER_MERGE_NEWER_SQL = upsert_into_silver(
    latest_per_code("product_dump"), "incoming.last_modified_t > stored.last_modified_t"
)

SILVER_DELETE_WITHDRAWN_SQL = """
SELECT code, last_modified_t, product_name, NOT EXISTS (FROM product_dump AS d WHERE d.code = s.code) AS is_deleted
FROM silver_products AS s"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in sorted(SILVER_COLUMNS)
)

SILVER_CHANGE_FEED_SQL = f"""
SELECT coalesce(o.code, n.code) AS code,
    CASE WHEN o.code IS NULL THEN 'added' WHEN n.code IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    o.last_modified_t AS old_modified_t, n.last_modified_t AS new_modified_t,
    CASE WHEN change_type = 'changed' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns
FROM {deduplicate_by_keys(FLAT_SILVER)} AS o FULL JOIN {latest_per_code("product_dump")} AS n ON o.code = n.code
WHERE change_type <> 'changed' OR changed_columns <> ''"""

SILVER_QUARANTINE_SQL = f"""
SELECT given.*, {REJECTION_REASON} AS reason
FROM {typed_products("bronze_products", also="raw AS given")}
WHERE reason IS NOT NULL"""
