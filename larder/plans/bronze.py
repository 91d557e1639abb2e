"""Jobs that load and maintain the bronze table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.layers.bronze import BronzeTable, get_high_water_mark
from larder.plans.workspace import create_scratch_lakehouse
from larder.schema import INGESTED, PRODUCT_COLUMNS
from larder.sources import catalogue
from larder.sources.archive import delivery_name, file_id, unpack_files
from larder.sources.cache import read_products
from larder.sources.scratch import new_scratch_path

# Additional dump columns that analysts request most often.
_EXTRA_COLUMNS = (
    "url",
    "creator",
    "created_t",
    "quantity",
    "ingredients_text",
    "fiber_100g",
)


def bronze_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create bronze from an initial dump, loading every row as is with an ingestion timestamp."""
    bronze = create_scratch_lakehouse(spark).bronze
    return bronze.read(bronze.load(catalogue.product_dump(spark, data_dir)))


def bronze_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append dump rows above the high-water mark; return all of bronze, flagging appended rows with ``is_new``."""
    bronze = create_scratch_lakehouse(spark, bronze_from=data_dir).bronze
    return bronze.read_marking_new(bronze.load(catalogue.product_dump(spark, data_dir)))


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all columns of each delivery with schema evolution; return the product columns and six extra columns."""
    bronze = BronzeTable(spark, new_scratch_path(spark, "bronze"), columns=None)
    archive = catalogue.dump_files(spark, data_dir)
    for source in unpack_files(
        archive, new_scratch_path(spark, "deliveries"), F.col("dump_date")
    ):
        bronze.load(read_products(spark, source, keep_others=True).records)
    bronze_df = bronze.read() if bronze.exists() else read_products(spark, []).records
    extra_cols = (
        name if name in bronze_df.columns else F.lit(None).cast("string").alias(name)
        for name in _EXTRA_COLUMNS
    )
    return bronze_df.select(
        file_id(),
        delivery_name().cast("date").alias("dump_date"),
        *PRODUCT_COLUMNS,
        *extra_cols
    )


def bronze_guarded_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump, quarantining future-dated rows that would advance the high-water mark past later dumps.

    Returns both the appended and the quarantined rows, distinguished by ``is_held_back``.
    """
    lakehouse = create_scratch_lakehouse(spark, bronze_from=data_dir)
    commit = lakehouse.bronze.load(
        lakehouse.hold_back_future(catalogue.product_dump(spark, data_dir))
    )
    appended = (
        lakehouse.bronze.read_written(commit)
        .drop(INGESTED)
        .withColumn("is_held_back", F.lit(False))
    )
    return appended.unionByName(
        lakehouse.held_back.read().withColumn("is_held_back", F.lit(True))
    )


def bronze_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze's maximum modification time, the cutoff for the next incremental load."""
    return get_high_water_mark(catalogue.bronze_products(spark, data_dir))


def bronze_backfill_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return late-arriving revisions: dump rows at or below the high-water mark and not in bronze."""
    bronze = create_scratch_lakehouse(spark, bronze_from=data_dir).bronze
    return bronze.read_written(
        bronze.backfill(catalogue.product_dump(spark, data_dir))
    ).drop(INGESTED)


def bronze_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite bronze with identical rows deduplicated, partitioned by modification year."""
    bronze = create_scratch_lakehouse(spark, bronze_from=data_dir).bronze
    return bronze.read(bronze.compact())
