"""Jobs that run the lakehouse end to end and inspect the resulting tables."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import SECONDS_PER_DAY, utc_month
from larder.layers.cleaning import (
    get_latest_revisions,
    get_valid_revisions,
    with_tags_joined,
)
from larder.layers.lakehouse import Lakehouse, run
from larder.layers.silver import SilverTable, build_rollback_report
from larder.operators.columns import union_all
from larder.operators.profile import describe_table
from larder.plans.workspace import create_scratch_lakehouse
from larder.schema import CODE, GRADE, INGESTED, MODIFIED, NAME, SILVER_SCHEMA, SUGARS
from larder.sources import catalogue
from larder.sources.archive import unpack_files
from larder.sources.scratch import new_scratch_path
from larder.sources.tables import Version

FAULTY_LOAD_DAY = date(2025, 2, 17)


def lakehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each dump, oldest first, through the cache, bronze and silver of an empty lakehouse; return silver."""
    lakehouse = create_scratch_lakehouse(spark)
    archive_df = catalogue.dump_files(spark, data_dir)
    for source in unpack_files(
        archive_df, new_scratch_path(spark, "deliveries"), F.col("dump_date")
    ):
        run(spark, source, lakehouse.root)
    return with_tags_joined(
        lakehouse.silver.read(lakehouse.silver.create_if_absent(SILVER_SCHEMA))
    )


def lakehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a standard refresh: append the dump to bronze, clean all of bronze and upsert into silver; return silver."""
    lakehouse = create_scratch_lakehouse(
        spark, bronze_from=data_dir, silver_from=data_dir
    )
    lakehouse.refresh(catalogue.product_dump(spark, data_dir))
    return with_tags_joined(lakehouse.silver.read())


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from bronze, then load the dump and clean only the newly loaded rows; return silver.

    This is the weekly run for an existing lakehouse. The result is the same as reprocessing all of bronze.
    """
    lakehouse = create_scratch_lakehouse(spark, bronze_from=data_dir)
    lakehouse.refresh_silver()
    lakehouse.refresh(catalogue.product_dump(spark, data_dir))
    return with_tags_joined(lakehouse.silver.read())


def lakehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery by interrupting a refresh before each of its two commits and restarting it.

    Return the table status visible to readers at each stage. Every attempt and status check uses a new
    ``Lakehouse`` instance, so it depends only on persisted state.
    """
    root = create_scratch_lakehouse(
        spark, bronze_from=data_dir, silver_from=data_dir
    ).root
    dump_df = catalogue.product_dump(spark, data_dir)
    dump_path = catalogue.table_path(data_dir, catalogue.DUMP)
    statuses = {"start": Lakehouse(spark, root).status()}
    for stage, n_published in (("first_stop", 0), ("second_stop", 1)):
        for step, (table, staged_version) in enumerate(
            Lakehouse(spark, root).refresh_steps(dump_df, dump_path)
        ):
            if step == n_published:
                break
            table.publish(staged_version)
        statuses[stage] = Lakehouse(spark, root).status()
    Lakehouse(spark, root).refresh(dump_df, dump_path)
    statuses["end"] = Lakehouse(spark, root).status()
    return union_all(
        status_df.select(F.lit(stage).alias("moment"), "*")
        for stage, status_df in statuses.items()
    )


def lakehouse_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, roll back one faulty load in all layers, and return each product's rollback action."""
    lakehouse = create_scratch_lakehouse(spark, bronze_from=data_dir)
    initial_version = lakehouse.refresh_silver()
    lakehouse.publish_gold()
    lakehouse.roll_back(FAULTY_LOAD_DAY)
    return build_rollback_report(
        lakehouse.silver.read(initial_version), lakehouse.silver.read()
    )


def layer_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored bronze and silver tables: columns, data types, row counts and null counts."""
    return union_all(
        describe_table(catalogue.read_table(spark, data_dir, table_name)).select(
            F.lit(layer).alias("layer"), "*"
        )
        for layer, table_name in (
            ("bronze", catalogue.BRONZE),
            ("silver", catalogue.SILVER),
        )
    )


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bronze in one batch per ingestion month and return the version history of bronze and silver."""
    lakehouse = create_scratch_lakehouse(spark)
    for month, month_df in _iter_monthly_loads(
        catalogue.bronze_products(spark, data_dir)
    ):
        bronze_version = lakehouse.bronze.append(month_df, load_month=month)
        _merge_month(
            lakehouse.silver, month, lakehouse.bronze.read_written(bronze_version)
        )
    return lakehouse.history().select(
        "layer",
        "version_no",
        "operation_name",
        F.col("notes")["load_month"].cast("date").alias("load_month"),
        "n_inserted",
        "n_updated",
        "n_rows",
        "committed_at",
    )


def silver_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one silver version per ingestion month, then read each snapshot by version number."""
    silver = create_scratch_lakehouse(spark).silver
    monthly_loads = _iter_monthly_loads(catalogue.bronze_products(spark, data_dir))
    version_numbers = [
        _merge_month(silver, month, month_df).version_no
        for month, month_df in monthly_loads
    ]
    versions = [silver.version(number) for number in version_numbers] or [
        silver.create_if_absent(SILVER_SCHEMA)
    ]
    return union_all(
        silver.read(version).select(
            F.lit(version.version_no).alias("version_no"),
            CODE,
            MODIFIED,
            NAME,
            GRADE,
            SUGARS,
        )
        for version in versions
    )


def _merge_month(silver: SilverTable, month: str, raw_df: DataFrame) -> Version:
    """Merge one month's rows into silver, with the same result as cleaning and upserting all months to date."""
    if silver.exists():
        return silver.publish(
            silver.stage_best(get_valid_revisions(raw_df), load_month=month)
        )
    return silver.upsert(get_latest_revisions(raw_df), load_month=month)


def _iter_monthly_loads(bronze_df: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield the start date and rows of each UTC ingestion month, in chronological order."""
    ingested_at = F.col(INGESTED)
    month = F.col("month")
    months_df = bronze_df.select(utc_month(ingested_at).alias("month")).distinct()
    bounds_df = months_df.select(
        F.unix_date(month), F.unix_date(F.add_months(month, 1)), month.cast("string")
    )
    for start_day, end_day, load_month in sorted(bounds_df.collect()):
        # Filter on literal bounds so Parquet predicate pushdown can skip the other months.
        start, end = (
            F.timestamp_seconds(F.lit(day * SECONDS_PER_DAY))
            for day in (start_day, end_day)
        )
        yield load_month, bronze_df.where((ingested_at >= start) & (ingested_at < end))
