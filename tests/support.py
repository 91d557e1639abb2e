"""Test helpers for building small DataFrames and comparing results."""

import importlib.util
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.cli import Job
from larder.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from larder.schema import BRONZE_SCHEMA, HEADER_ALIASES, PRODUCT_COLUMNS, SILVER_SCHEMA
from tests.odd_catalogue import encode_record

RAW_SCHEMA = StructType([BRONZE_SCHEMA[name] for name in PRODUCT_COLUMNS])

# Force large-scale code paths on small inputs: low hot-key threshold, no broadcasts, no partition coalescing.
LARGE_SCALE_SETTINGS = {
    HOT_KEY_ROWS_SETTING: 20,
    BROADCAST_BYTES_SETTING: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 3,
}


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.fieldNames(), row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def raw(
    code: str | None,
    timestamp: int | str | None,
    name: str | None = "Oat bar",
    **fields: str | None,
) -> dict:
    """Build a raw product row."""
    return {
        "code": code,
        "last_modified_t": None if timestamp is None else str(timestamp),
        "product_name": name,
        **fields,
    }


def make_raw_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, RAW_SCHEMA, rows)


def make_dump_text(*rows: Mapping) -> str:
    """Serialize raw rows as dump file text, including the header."""
    header = [HEADER_ALIASES.get(name, name) for name in PRODUCT_COLUMNS]
    return "\n".join(
        map(
            encode_record,
            [header, *([row.get(name) for name in PRODUCT_COLUMNS] for row in rows)],
        )
    )


def product(
    code: str, timestamp: int = 1, name: str = "Oat bar", **fields: object
) -> dict:
    """Build a silver product row."""
    return {"code": code, "last_modified_t": timestamp, "product_name": name, **fields}


def make_silver_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, SILVER_SCHEMA, rows)


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only ``columns``."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first and NaN last, ignoring floating-point noise."""

    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0, 0) if value is None else (1, value)

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing doubles with a tolerance."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    result = actual.toArrow()
    assert [(f.name, f.type.id) for f in result.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert result.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_tuples(result), collect_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def get_job_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for a built-in job, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{job.__name__.upper()}_SQL", None
    )


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition of ``df``."""
    return list(
        Counter(
            collect_tuples(df.selectExpr("*", "spark_partition_id() AS task"), "task")
        ).values()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
