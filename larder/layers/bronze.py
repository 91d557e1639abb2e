"""Bronze layer: every ingested raw revision, stored unmodified with its ingest timestamp."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, time, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from larder.functions.names import quoted_col, columns, sanitize_column_names
from larder.functions.numbers import parse_long
from larder.functions.text import is_missing
from larder.functions.times import SECONDS_PER_DAY, utc_year
from larder.operators.columns import with_columns_no_inline, require_columns
from larder.operators.skew import find_missing_keys
from larder.schema import CODE, INGESTED, MODIFIED, PRODUCT_COLUMNS
from larder.sources.tables import Version, VersionedTable

COPY_COUNT = "n_copies"
MODIFIED_YEAR = "modified_year"

_METADATA_COLUMNS = (INGESTED, COPY_COUNT, MODIFIED_YEAR)


def modified_seconds() -> Column:
    """Return a raw product row's modification time in epoch seconds, or null if it cannot be parsed."""
    return parse_long(F.col(MODIFIED))


def get_epoch_seconds(raw_df: DataFrame, time_column: str) -> Column:
    """Any feed's epoch seconds as a number. Text is parsed; whole numbers stay, so that scans can filter by them."""
    (field,) = require_columns(raw_df, [time_column]).schema
    if isinstance(field.dataType, StringType):
        return parse_long(quoted_col(time_column))
    if isinstance(field.dataType, IntegralType):
        return quoted_col(time_column)
    raise ValueError(
        f"{time_column} must hold epoch seconds as text or whole numbers, not {field.dataType.typeName()}"
    )


def with_ingest_time(rows: DataFrame) -> DataFrame:
    """Add ``ingest_at_t``, the ingest timestamp shared by all rows in a write."""
    return rows.withColumn(INGESTED, F.current_timestamp())


def ingested_on(day: date) -> Column:
    """Return whether a row was ingested on the given UTC day."""
    start = datetime.combine(day, time(), UTC)
    return (F.col(INGESTED) >= start) & (F.col(INGESTED) < start + timedelta(days=1))


def get_high_water_mark(raw_df: DataFrame, time_column: str = MODIFIED) -> DataFrame:
    """Return a single row whose ``mark`` is the maximum parseable timestamp, or null if there is none."""
    return raw_df.agg(F.max(get_epoch_seconds(raw_df, time_column)).alias("mark"))


def filter_above_watermark(
    dump_df: DataFrame, watermark: int | None, time_column: str = MODIFIED
) -> DataFrame:
    """Return rows strictly after ``watermark``. If it is None, return all rows, including those with no timestamp."""
    return (
        dump_df
        if watermark is None
        else dump_df.where(get_epoch_seconds(dump_df, time_column) > watermark)
    )


def is_future(now: datetime) -> Column:
    """Return whether a raw row is dated over a day after ``now``, e.g. due to epoch milliseconds. Never null."""
    return F.coalesce(
        modified_seconds() > int(now.timestamp()) + SECONDS_PER_DAY, F.lit(False)
    )


def find_late_rows(
    dump_df: DataFrame,
    bronze_df: DataFrame,
    watermark: int | None,
    key: str = CODE,
    time_column: str = MODIFIED,
) -> DataFrame:
    """Return dump rows at or below ``watermark`` whose (key, timestamp) pair is missing from bronze."""
    if watermark is None:
        return dump_df.limit(0)
    join_keys = [key, "_seconds"]
    incoming_df, existing_df = (
        with_columns_no_inline(rows, {"_seconds": get_epoch_seconds(rows, time_column)})
        for rows in (dump_df, bronze_df)
    )
    late_df = incoming_df.where(
        ~is_missing(quoted_col(key).cast("string")) & (F.col("_seconds") <= watermark)
    )
    return require_columns(
        find_missing_keys(late_df, existing_df, join_keys).join_to(
            late_df, join_keys, "semi"
        ),
        dump_df.columns,
    )


def deduplicate_raw_rows(bronze_df: DataFrame) -> DataFrame:
    """Deduplicate identical raw rows, recording each group's earliest ingest timestamp and total copy count."""
    data_columns = [name for name in bronze_df.columns if name not in _METADATA_COLUMNS]
    n_copies = F.sum(COPY_COUNT) if COPY_COUNT in bronze_df.columns else F.count("*")
    return bronze_df.groupBy(*columns(data_columns)).agg(
        F.min(INGESTED).alias(INGESTED), n_copies.alias(COPY_COUNT)
    )


class BronzeTable(VersionedTable):
    """Versioned raw table. Each write records its maximum timestamp, so loads get the watermark without a scan.

    A load must contain all of ``columns``; any others are dropped. With ``columns=None`` the schema
    evolves: new columns are added without rewriting the table, and rows loaded without a column
    have null in it. ``time_column`` holds epoch seconds.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] | None = PRODUCT_COLUMNS,
        time_column: str = MODIFIED,
    ):
        super().__init__(spark, path)
        self.columns = columns
        self.time_column = time_column

    def mark(self, version: Version | None) -> int | None:
        """Return the watermark (maximum parseable timestamp) of ``version``, or None if there is none or no table."""
        if version is None:
            return None
        if "mark" in version.notes:
            return version.notes["mark"]
        return get_high_water_mark(self.read(version), self.time_column).first().mark

    def adopt(self, parquet_path: str, **measures: Column) -> Version:
        watermark = F.max(parse_long(quoted_col(self.time_column).cast("string")))
        return super().adopt(parquet_path, mark=watermark, **measures)

    def load(self, dump_df: DataFrame, **notes: Any) -> Version:
        """Create bronze from all rows of ``dump_df``, or append those above the watermark. Reloading adds no rows."""
        return self.publish(self.stage_load(dump_df, **notes))

    def stage_load(self, dump_df: DataFrame, **notes: Any) -> Version:
        """Stage a :meth:`load` without publishing it."""
        base = self.latest()
        new_df = filter_above_watermark(
            self._delivered(dump_df, base), self.mark(base), self.time_column
        )
        return self.stage_append(
            with_ingest_time(new_df), base, is_above_mark=True, **notes
        )

    def read_marking_new(self, load_version: Version) -> DataFrame:
        """Read the table as of ``load_version``, with ``is_new`` flagging the rows that load added."""
        existing_df = self.read_inherited(load_version).withColumn(
            "is_new", F.lit(False)
        )
        return existing_df.unionByName(
            self.read_written(load_version).withColumn("is_new", F.lit(True))
        )

    def append(self, rows: DataFrame, **notes: Any) -> Version:
        """Append rows that already have an ingest timestamp, regardless of the watermark."""
        return self.publish(self.stage_append(rows, self.latest(), **notes))

    def stage_append(
        self,
        rows: DataFrame,
        base: Version | None,
        operation: str = "append",
        **notes: Any,
    ) -> Version:
        """Stage an append of ``rows`` using the layout of ``base``, and carry the watermark forward."""
        if base and MODIFIED_YEAR in base.partition_by:
            rows = self._with_year(rows.withColumn(COPY_COUNT, F.lit(1).cast("long")))
        if base and self.columns is None:
            rows = self.read_folders(base, []).unionByName(
                rows, allowMissingColumns=True
            )
            new_fields = rows.schema[len(base.struct_type) :].jsonValue()["fields"]
            base = replace(
                base,
                schema={**base.schema, "fields": base.schema["fields"] + new_fields},
            )
        max_seconds = F.max(get_epoch_seconds(rows, self.time_column))
        staged = self.stage(
            rows, base, operation, append=True, measures={"mark": max_seconds}
        )
        watermarks = [
            watermark
            for watermark in (self.mark(base), staged.notes["mark"])
            if watermark is not None
        ]
        return replace(staged, notes={**notes, "mark": max(watermarks, default=None)})

    def writes_since(self, version_no: int) -> list[Version]:
        """Return the versions after ``version_no``, oldest first."""
        return [
            self.version(number)
            for number in range(version_no + 1, self.current().version_no + 1)
        ]

    def backfill(self, dump_df: DataFrame, key: str = CODE) -> Version:
        """Append late-arriving revisions that incremental loads would always skip. The watermark is unchanged."""
        base = self.current()
        late_df = find_late_rows(
            self._delivered(dump_df, base),
            self.read(base),
            self.mark(base),
            key,
            self.time_column,
        )
        return self.publish(
            self.stage_append(with_ingest_time(late_df), base, "backfill")
        )

    def retract(self, day: date) -> Version:
        """Delete the rows ingested on a UTC ``day``, lowering the watermark accordingly. No-op if there are none.

        Raises ``ValueError`` if :meth:`compact` has merged them with duplicates, which may be from other days.
        """
        base = self.current()
        to_delete_df = self.read(base).where(ingested_on(day))
        if to_delete_df.isEmpty():
            return base
        if (
            COPY_COUNT in to_delete_df.columns
            and not to_delete_df.where(F.col(COPY_COUNT) > 1).isEmpty()
        ):
            raise ValueError(
                f"the load of {day} was compacted; restore the version before the compaction first"
            )
        return self.publish(
            self.stage_delete(
                base, ingested_on(day), "retract", retracted_day=day.isoformat()
            )
        )

    def read_retracted(self, retraction: Version) -> DataFrame:
        """Return the rows deleted in a version created by :meth:`retract`."""
        day = date.fromisoformat(retraction.notes["retracted_day"])
        return self.read(self.version(retraction.version_no - 1)).where(
            ingested_on(day)
        )

    def compact(self) -> Version:
        """Rewrite the table with :func:`deduplicate_raw_rows` applied, partitioned by modification year."""
        base = self.current()
        # Rebalance to avoid small files within each year and to split the skewed recent years.
        rows = self._with_year(deduplicate_raw_rows(self.read(base))).hint(
            "rebalance", MODIFIED_YEAR
        )
        measures = {"n_inserted": F.lit(0)}
        notes = {"mark": self.mark(base)}
        return self.publish(
            self.stage(
                rows,
                base,
                "compact",
                partition_by=[MODIFIED_YEAR],
                measures=measures,
                notes=notes,
            )
        )

    def _delivered(self, dump_df: DataFrame, base: Version | None) -> DataFrame:
        if self.columns is not None:
            return require_columns(dump_df, self.columns)
        return dump_df.toDF(
            *sanitize_column_names(
                dump_df.columns,
                base.struct_type.names if base else (),
                _METADATA_COLUMNS,
            )
        )

    def _with_year(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.withColumn(
            MODIFIED_YEAR, get_epoch_seconds(raw_df, self.time_column)
        ).withColumn(MODIFIED_YEAR, utc_year(F.col(MODIFIED_YEAR)))
