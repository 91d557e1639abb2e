"""Cache the product columns of dump files as Snappy Parquet so that each file is parsed only once."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.skew import Lookup
from larder.schema import HEADER_ALIASES, PRODUCT_COLUMNS
from larder.sources.files import Location
from larder.sources.tables import VersionedTable
from larder.sources.tsv import SOURCE_FILE, Dump, Source, list_files, read_dump

BUILD, REBUILD, KEEP = "build", "rebuild", "keep"
CACHED_AT = "cached_at"


def read_products(
    spark: SparkSession, source: Source, *, keep_others: bool = False
) -> Dump:
    """Read the 17 product columns (all columns with ``keep_others``), rejecting files that lack any of the 17."""
    return read_dump(spark, source, PRODUCT_COLUMNS, HEADER_ALIASES, keep_others)


def plan_cache_actions(
    files_df: DataFrame, entries_df: DataFrame, file_key: str
) -> DataFrame:
    """Assign each file an action: build if uncached, rebuild if modified strictly after caching, otherwise keep.

    ``files_df`` must have ``modified_at`` and ``entries_df`` must have ``cached_at``. Deleted files stay cached.
    """
    action = (
        F.when(F.isnull(CACHED_AT), BUILD)
        .when(F.col("modified_at") > F.col(CACHED_AT), REBUILD)
        .otherwise(KEEP)
    )
    return files_df.join(entries_df, file_key, "full").select(
        file_key, action.alias("cache_action")
    )


def select_files_to_read(actions_df: DataFrame) -> DataFrame:
    """Filter the output of :func:`plan_cache_actions` to the files to build or rebuild."""
    return actions_df.where(F.col("cache_action") != KEEP)


class DumpCache:
    """A cache of dump records, with one entry per file holding its cache timestamp and any missing columns.

    Recaching a file deletes its old records and appends the new ones. The entries table references a
    specific version of the records table, so committing the entries updates all files atomically.
    """

    def __init__(self, spark: SparkSession, path: str, file_key: str = SOURCE_FILE):
        self.spark = spark
        self.file_key = file_key
        self.records = VersionedTable(spark, f"{path}/records")
        self.entries = VersionedTable(spark, f"{path}/entries")

    def refresh(self, source: str) -> None:
        """Cache new or modified files in ``source``. An existing cache is left unchanged if the source is missing."""
        started_at = datetime.now(UTC)
        if not self.entries.exists():
            self.overwrite(read_products(self.spark, source), started_at)
        elif Location(self.spark, source).exists():
            actions_df = plan_cache_actions(
                list_files(self.spark, source), self.entries.read(), self.file_key
            )
            # Safe to collect: only file names, and no more than Spark's own source listing already holds.
            stale_paths = [
                row[self.file_key] for row in select_files_to_read(actions_df).collect()
            ]
            if stale_paths:
                self.update(read_products(self.spark, stale_paths), started_at)

    def overwrite(self, dump: Dump, cached_at: datetime | None = None) -> None:
        """Replace the entire cache with ``dump``."""
        entries_df = _build_cache_entries(dump, cached_at)
        self.entries.overwrite(
            entries_df, records_version=self.records.overwrite(dump.records).version_no
        )

    def update(self, dump: Dump, cached_at: datetime | None = None) -> DataFrame:
        """Upsert the files in ``dump`` into the cache and return the newly written records."""
        entries_df = _build_cache_entries(dump, cached_at)
        if self.records.exists():
            self._take_out(Lookup.of(dump.files.select(self.file_key)))
        records_version = self.records.append(dump.records)
        if self.entries.exists():
            unchanged_df = self.entries.read().join(dump.files, self.file_key, "anti")
            entries_df = entries_df.unionByName(unchanged_df, allowMissingColumns=True)
        self.entries.overwrite(entries_df, records_version=records_version.version_no)
        return self.records.read_written(records_version)

    def read(self) -> DataFrame:
        """Read the current records of all cached files."""
        return self.records.read(
            self.records.version(self.entries.current().notes["records_version"])
        )

    def refused_files(self) -> DataFrame:
        """Return the rejected files and the columns missing from their headers."""
        return self.entries.read().where(F.size("missing_columns") > 0)

    def _take_out(self, file_lookup: Lookup) -> None:
        base = self.records.current()
        rewrite_df, retained_files = self.records.split(base, file_lookup.matches_in)
        remaining_df = file_lookup.join_to(rewrite_df, [self.file_key], "anti")
        metrics = {"n_inserted": F.lit(0)}
        self.records.publish(
            self.records.stage(
                remaining_df, base, "delete", kept=retained_files, measures=metrics
            )
        )


def _build_cache_entries(dump: Dump, cached_at: datetime | None) -> DataFrame:
    return dump.files.withColumn(CACHED_AT, F.lit(cached_at or datetime.now(UTC)))
