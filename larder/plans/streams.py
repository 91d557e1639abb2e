"""Jobs that replay a table through a streaming query in several batches, restarting the query between them."""

from pyspark.sql import DataFrame, SparkSession

from larder.layers.cleaning import with_tags_joined
from larder.layers.gold import GRADE_BY_COUNTRY
from larder.plans.workspace import create_scratch_lakehouse
from larder.schema import CODE, EDITOR, INGESTED, MODIFIED, NAME
from larder.sources.archive import with_file_id
from larder.sources.catalogue import bronze_products, dump_files, product_dump
from larder.sources.scratch import new_scratch_path
from larder.streaming import ingest, live, monitors
from larder.streaming.replay import replay_files, replay_table


def stream_files_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each dump file into bronze exactly once as it arrives in the landing directory; return bronze."""
    bronze = create_scratch_lakehouse(spark).bronze
    replay_files(
        dump_files(spark, data_dir),
        lambda landing_dir, checkpoint: ingest.ingest_files_to_bronze(
            landing_dir, bronze, checkpoint
        ),
    )
    return with_file_id(bronze.read())


def stream_dedupe_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate revisions across overlapping loads, regardless of how often or how late duplicates arrive."""
    output_path = new_scratch_path(spark, "revisions")
    revisions_df = bronze_products(spark, data_dir).select(
        CODE, MODIFIED, NAME, INGESTED
    )
    replay_table(
        revisions_df,
        lambda stream_df, checkpoint: ingest.deduplicate_revisions(
            stream_df, output_path, checkpoint
        ),
    )
    return spark.read.schema(
        f"{CODE} string, {MODIFIED} bigint, {NAME} string, {INGESTED} timestamp"
    ).parquet(output_path)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of bronze rows into silver, cleaning only new rows; return silver."""
    silver = create_scratch_lakehouse(spark).silver
    replay_table(
        bronze_products(spark, data_dir),
        lambda stream_df, checkpoint: live.maintain_silver(
            stream_df, silver, checkpoint
        ),
    )
    return with_tags_joined(silver.read())


def stream_grade_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain product counts by country and grade as products are inserted and updated."""
    counted_revisions = live.CountedRevisions(spark, new_scratch_path(spark, "counted"))
    counts_table = create_scratch_lakehouse(spark).gold.table(GRADE_BY_COUNTRY)
    bronze_df = bronze_products(spark, data_dir)
    replay_table(
        bronze_df,
        lambda stream_df, checkpoint: live.maintain_grade_counts(
            stream_df, counted_revisions, counts_table, checkpoint
        ),
    )
    return counts_table.read()


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor edit volume, rejected rows and late-arriving rows by modification date."""
    quality_table = create_scratch_lakehouse(spark).table("daily_quality")
    bronze_df = bronze_products(spark, data_dir)
    replay_table(
        bronze_df,
        lambda stream_df, checkpoint: monitors.monitor_quality(
            stream_df, quality_table, checkpoint
        ),
    )
    return quality_table.read()


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each contributor's edits into sessions to distinguish bot activity from manual edits."""
    activity = monitors.EditActivity(spark, new_scratch_path(spark, "activity"))
    edits_df = product_dump(spark, data_dir).select(EDITOR, MODIFIED)
    replay_table(
        edits_df,
        lambda stream_df, checkpoint: monitors.track_edits(
            stream_df, activity, checkpoint
        ),
    )
    return activity.sessions()
