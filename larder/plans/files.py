"""Jobs that audit delivered dump files and maintain their columnar cache."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.analytics import quality
from larder.operators.skew import Lookup
from larder.sources import catalogue
from larder.sources.archive import dump_with_file_ids, unpack_files
from larder.sources.cache import (
    DumpCache,
    plan_cache_actions,
    select_files_to_read,
    read_products,
)
from larder.sources.scratch import new_scratch_path
from larder.sources.tsv import Dump


def dump_to_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every delivered file and cache its 17 product columns; files missing any are rejected and logged."""
    cache = DumpCache(spark, new_scratch_path(spark, "cache"), "file_id")
    cache.overwrite(_unpack_and_read(catalogue.dump_files(spark, data_dir)))
    return cache.read()


def cache_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the cache for new or modified files only; return the action taken for each file."""
    cache = DumpCache(spark, new_scratch_path(spark, "cache"), "file_id")
    cache.entries.adopt(catalogue.table_path(data_dir, catalogue.CACHE_ENTRIES))
    files = catalogue.dump_files(spark, data_dir)
    actions = plan_cache_actions(files, cache.entries.read(), "file_id")
    stale_file_ids = Lookup.of(select_files_to_read(actions).select("file_id"))
    written = cache.update(_unpack_and_read(stale_file_ids.matches_in(files)))
    actions_with_counts = actions.join(
        written.groupBy("file_id").count(), "file_id", "left"
    )
    return actions_with_counts.select(
        "file_id", "cache_action", F.coalesce("count", F.lit(0)).alias("n_rows_written")
    )


def dump_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's schema drift and malformed records, which the permissive reader hides."""
    return quality.audit_files(catalogue.dump_files(spark, data_dir))


def _unpack_and_read(archive: DataFrame) -> Dump:
    staging_dir = new_scratch_path(archive.sparkSession, "deliveries")
    unpack_files(archive, staging_dir)
    return dump_with_file_ids(read_products(archive.sparkSession, staging_dir))
