"""Versioned Parquet tables with atomic commits and time travel.

    <table>/data/write_id=<id>/   the immutable Parquet files of one write
    <table>/versions/<n>.json     the manifest of version n: its directories or files, and its commit metadata

Spark writes the data. Publishing commits it with a single rename of the small manifest, so a job that
fails earlier leaves only an orphaned directory that readers ignore. A table supports one writer at a time.
"""

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.operators.columns import require_columns
from larder.sources.files import Location, escape_glob
from larder.sources.scratch import observe_metrics

_HISTORY_SCHEMA = (
    "version_no int, operation_name string, n_inserted bigint, n_updated bigint, n_deleted bigint, "
    "n_rows bigint, committed_at timestamp, notes map<string, string>"
)
# Files with less than this fraction of the mean row count per file are compacted.
_SMALL_FILE_RATIO = 0.25


class NoSuchVersionError(LookupError):
    """The table or the requested version does not exist."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed a version after this one was staged."""


@dataclass(frozen=True)
class Version:
    """A table snapshot and the metadata of the commit that produced it."""

    version_no: int
    operation_name: str
    schema: dict[str, Any]
    # Row count per data directory, oldest first. Partially rewritten directories are listed file by file.
    folders: dict[str, int] = field(default_factory=dict)
    n_rows: int = 0
    n_inserted: int = 0
    n_updated: int = 0
    n_deleted: int = 0
    partition_by: list[str] = field(default_factory=list)
    # Columns stored alongside the data columns to record how the write changed each row.
    audit_columns: list[str] = field(default_factory=list)
    # Custom metadata for this version, such as its high-water mark.
    notes: dict[str, Any] = field(default_factory=dict)
    # The last batch ID applied by each stream that has written to the table.
    stream_batches: dict[str, int] = field(default_factory=dict)
    committed_at: str = ""

    @property
    def struct_type(self) -> StructType:
        """The stored schema as a ``StructType``."""
        return StructType.fromJson(self.schema)


class VersionedTable:
    """A versioned Parquet table at ``path``, on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(Location(spark, path))

    def exists(self) -> bool:
        return self.latest() is not None

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if the table does not exist."""
        file_names = Location(self.spark, f"{self.path}/versions").child_names()
        version_numbers = [
            int(stem)
            for name in file_names
            if (stem := name.removesuffix(".json")).isdigit()
        ]
        return self.version(max(version_numbers)) if version_numbers else None

    def current(self) -> Version:
        """Return the latest committed version, raising :class:`NoSuchVersionError` if the table does not exist."""
        version = self.latest()
        if version is None:
            raise NoSuchVersionError(f"no table at {self.path}")
        return version

    def version(self, version_no: int) -> Version:
        """Load a committed version by its zero-based number."""
        manifest = self._record(version_no)
        if not manifest.exists():
            raise NoSuchVersionError(f"{self.path} has no version {version_no}")
        return Version(**json.loads(manifest.read_text()))

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the snapshot at ``version``, by default the latest. Later writes do not affect the DataFrame."""
        version = version or self.current()
        return self.read_folders(version, version.folders).drop(*version.audit_columns)

    def read_written(self, version: Version) -> DataFrame:
        """Read the rows written by ``version``, including audit columns. For an append, these are the new rows."""
        return self.read_folders(version, list(version.folders)[-1:])

    def read_inherited(self, version: Version) -> DataFrame:
        """Read the rows carried over unchanged from the previous version. For an append, these are the old rows."""
        return self.read_folders(version, list(version.folders)[:-1])

    def read_appended(self, start: Version, end: Version) -> DataFrame | None:
        """Read the rows appended between two versions, or return None if the table was rewritten in between."""
        if not start.folders.keys() <= end.folders.keys():
            return None
        return self.read_folders(
            end, [folder for folder in end.folders if folder not in start.folders]
        )

    def read_folders(self, version: Version, folders: Iterable[str]) -> DataFrame:
        """Read the given data directories or files using the stored schema of ``version``."""
        schema = version.struct_type
        reader = self.spark.read.schema(schema)
        if version.partition_by:
            reader = reader.option("basePath", f"{self.path}/data")
        paths = (escape_glob(self.folder_path(folder)) for folder in folders)
        return require_columns(reader.parquet(*paths), schema.fieldNames())

    def split(
        self, version: Version, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, dict[str, int]]:
        """Return all rows of the files where ``filter_fn`` matches a row, and the other files to pass as ``kept``.

        The scan reads only the columns that the filter needs. Small files are also selected for
        rewriting and compacted, so that frequent small writes do not accumulate them.
        """
        stored_df = self.read_folders(version, version.folders).withColumn(
            "_file", F.col("_metadata.file_path")
        )
        matched_df = filter_fn(stored_df).select("_file", F.lit(True).alias("is_hit"))
        flagged_df = matched_df.union(stored_df.select("_file", F.lit(False)))
        file_stats = (
            flagged_df.groupBy("_file")
            .agg(F.count_if(~F.col("is_hit")), F.max("is_hit"))
            .collect()
        )
        mean_rows = version.n_rows / max(len(file_stats), 1)
        small_files = {}
        matched_files = {}
        kept = {}
        for uri, n_rows, has_match in sorted(file_stats):
            file_group = (
                small_files
                if n_rows < _SMALL_FILE_RATIO * mean_rows
                else matched_files if has_match else kept
            )
            file_group[unquote(uri).removeprefix(f"{self.path}/")] = n_rows
        rewrite_df = self.read(replace(version, folders=matched_files))
        if small_files:
            n_partitions = math.ceil(sum(small_files.values()) / mean_rows)
            rewrite_df = rewrite_df.union(
                self.read(replace(version, folders=small_files)).coalesce(n_partitions)
            )
        return rewrite_df, kept

    def folder_path(self, folder: str) -> str:
        """Resolve a manifest entry to a full path. Table-owned paths are relative; adopted paths are absolute."""
        return f"{self.path}/{folder}" if folder.startswith("data/") else folder

    def history(self) -> DataFrame:
        """Return the commit history: one row per version with its operation, row counts and timestamp."""
        return self.spark.read.schema(_HISTORY_SCHEMA).json(
            [f"{self.path}/versions"] if self.exists() else []
        )

    def overwrite(self, df: DataFrame, **notes: Any) -> Version:
        """Create the table or replace all its rows."""
        return self.publish(self.stage(df, self.latest(), "overwrite", notes=notes))

    def append(self, df: DataFrame, **notes: Any) -> Version:
        """Create the table or append rows without rewriting existing data."""
        return self.publish(
            self.stage(df, self.latest(), "append", append=True, notes=notes)
        )

    def restore(self, version_no: int) -> Version:
        """Roll back by committing an earlier snapshot as the latest version. No data is copied or lost."""
        return self.publish(
            self.stage_again(
                self.version(version_no), "restore", restored_version=version_no
            )
        )

    def create_if_absent(self, schema: StructType) -> Version:
        """Return the latest version, creating an empty table first if none exists."""
        return self.latest() or self.publish(Version(0, "create", schema.jsonValue()))

    def adopt(self, parquet_path: str, **measures: Column) -> Version:
        """Register existing Parquet data as the table's first version. The data is never copied or modified."""
        folder = str(Location(self.spark, parquet_path))
        df = self.spark.read.parquet(folder)
        n_rows, *metric_values = df.agg(F.count("*"), *measures.values()).first()
        notes = dict(zip(measures, metric_values))
        return self.publish(
            Version(
                0,
                "adopt",
                df.schema.jsonValue(),
                {folder: n_rows},
                n_rows,
                n_rows,
                notes=notes,
            )
        )

    def stage(
        self,
        df: DataFrame,
        base: Version | None,
        operation: str,
        *,
        append: bool = False,
        kept: Mapping[str, int] | None = None,
        partition_by: Sequence[str] = (),
        audit_columns: Sequence[str] = (),
        measures: Mapping[str, Column] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Version:
        """Write the next version after ``base``. It is not visible to readers until committed with :meth:`publish`.

        ``df`` replaces the rows of ``base``, except those in the ``kept`` files returned by :meth:`split`.
        With ``append``, all existing rows are retained. ``measures`` are aggregates observed during the write:
        ``n_inserted`` and ``n_updated`` are recorded in the commit history, and the rest in ``notes``.
        """
        if base and append:
            df = self._fit(df, base)
            kept = base.folders
            partition_by = base.partition_by
            audit_columns = base.audit_columns
        folder = f"data/write_id=w{uuid4().hex}"
        output_df, observation = observe_metrics(df, measures or {})
        output_df.write.parquet(
            self.folder_path(folder),
            partitionBy=list(partition_by) or None,
            compression="snappy",
        )

        metrics = observation.get
        folders = {**(kept or {}), folder: metrics.pop("n_rows")}
        n_rows = sum(folders.values())
        n_inserted = metrics.pop("n_inserted", folders[folder])
        previous_version = base or Version(-1, "absent", {})
        return Version(
            version_no=previous_version.version_no + 1,
            operation_name=operation if base else "create",
            schema=df.schema.jsonValue(),
            folders=folders,
            n_rows=n_rows,
            n_inserted=n_inserted,
            n_updated=metrics.pop("n_updated", 0),
            n_deleted=previous_version.n_rows + n_inserted - n_rows,
            partition_by=list(partition_by),
            audit_columns=list(audit_columns),
            notes={**metrics, **(notes or {})},
            stream_batches=previous_version.stream_batches,
            committed_at=previous_version.committed_at,
        )

    def stage_delete(
        self, base: Version, condition: Column, operation: str = "delete", **notes: Any
    ) -> Version:
        """Stage a delete of the rows matching ``condition``. Only files with matches and small files are rewritten."""
        rewrite_df, kept = self.split(base, lambda df: df.where(condition))
        remaining_df = rewrite_df.where(~condition.eqNullSafe(True))
        metrics = {"n_inserted": F.lit(0)}
        return self.stage(
            remaining_df,
            base,
            operation,
            kept=kept,
            partition_by=base.partition_by,
            measures=metrics,
            notes=notes,
        )

    def stage_again(self, version: Version, operation: str, **notes: Any) -> Version:
        """Stage a metadata-only version that references the same data as ``version``. Nothing is written."""
        base = self.current()
        n_inserted = sum(
            n_rows
            for folder, n_rows in version.folders.items()
            if folder not in base.folders
        )
        return replace(
            version,
            version_no=base.version_no + 1,
            operation_name=operation,
            n_inserted=n_inserted,
            n_updated=0,
            n_deleted=base.n_rows + n_inserted - version.n_rows,
            notes=notes,
            stream_batches=base.stream_batches,
            committed_at=base.committed_at,
        )

    def publish(self, staged_version: Version) -> Version:
        """Commit a staged version. Its timestamp is never earlier than its base version's, even with clock skew."""
        now = datetime.now(UTC).isoformat(timespec="microseconds")
        version = replace(
            staged_version, committed_at=max(now, staged_version.committed_at)
        )
        temp_manifest = Location(
            self.spark, f"{self.path}/versions/_draft-{uuid4().hex}"
        )
        temp_manifest.write_text(json.dumps(asdict(version)))
        try:
            temp_manifest.move_to(self._record(version.version_no))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} already has a version {version.version_no}"
            ) from error
        return version

    def _record(self, version_no: int) -> Location:
        return Location(self.spark, f"{self.path}/versions/{version_no:010d}.json")

    def _fit(self, df: DataFrame, version: Version) -> DataFrame:
        """Validate that ``df`` has exactly the columns and types of ``version``, and reorder its columns to match."""
        schema = version.struct_type
        if dict(df.dtypes) != {
            column.name: column.dataType.simpleString() for column in schema
        }:
            raise ValueError(
                f"cannot append {df.schema.simpleString()} to {schema.simpleString()} at {self.path}"
            )
        return require_columns(df, schema.fieldNames())
