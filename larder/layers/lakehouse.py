"""Pipeline orchestration: load a dump through the cache into bronze, silver and gold."""

from collections.abc import Iterator
from dataclasses import replace
from datetime import UTC, date, datetime
from hashlib import sha256
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.layers.bronze import BronzeTable, is_future, modified_seconds
from larder.layers.cleaning import get_latest_revisions, get_valid_revisions
from larder.layers.gold import GoldTables
from larder.layers.quarantine import Quarantine
from larder.layers.silver import SilverTable, if_better
from larder.layers.star import StarSchema
from larder.operators.columns import require_columns, union_all
from larder.operators.skew import Lookup
from larder.schema import CODE, MODIFIED, PRODUCT_COLUMNS
from larder.sources.cache import DumpCache
from larder.sources.files import Location
from larder.sources.tables import Version, VersionedTable

# For loads up to this fraction of silver's row count, it is worth pruning unaffected files before merging.
_SMALL_LOAD_SHARE = 0.25


class Lakehouse:
    """All tables under one root path. Instances are stateless, so a new one can resume an interrupted run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self.bronze = BronzeTable(spark, f"{root}/bronze")
        self.silver = SilverTable(spark, f"{root}/silver")
        self.gold = GoldTables(spark, f"{root}/gold")
        self.star = StarSchema(spark, f"{root}/gold")
        self.quarantine = Quarantine(spark, f"{root}/quarantine")
        self.held_back = self.table("held_back")

    @property
    def layers(self) -> dict[str, VersionedTable]:
        return {"bronze": self.bronze, "silver": self.silver}

    def table(self, name: str) -> VersionedTable:
        """Return an auxiliary table under the lakehouse root, such as the product history."""
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def folder_for(self, purpose: str, source: str) -> str:
        """Return the directory for source-specific data, such as a cache or streaming checkpoint."""
        return f"{self.root}/{purpose}/{sha256(str(Location(self.spark, source)).encode()).hexdigest()[:16]}"

    def cache_of(self, source: str) -> DumpCache:
        """Return the columnar cache for a source directory."""
        return DumpCache(self.spark, self.folder_for("cache", source))

    def run(self, source: str, hold_future: bool = False) -> None:
        """Cache the dump files in the ``source`` directory and :meth:`refresh` from that cache.

        If ``hold_future`` is set, first filter the dump with :meth:`hold_back_future`.
        """
        cache = self.cache_of(source)
        cache.refresh(source)
        dump = self.hold_back_future(cache.read()) if hold_future else cache.read()
        self.refresh(dump, delivery=f"{source}@{cache.entries.current().version_no}")

    def hold_back_future(self, dump: DataFrame) -> DataFrame:
        """Write the future-dated rows of ``dump`` to a new version of ``held_back`` and return the rest.

        A single such row in bronze would advance the high-water mark so far that later loads are skipped entirely.
        """
        products = require_columns(dump, PRODUCT_COLUMNS)
        is_future_dated = is_future(datetime.now(UTC))
        self.held_back.overwrite(products.where(is_future_dated))
        return products.where(~is_future_dated)

    def refresh(self, dump: DataFrame, delivery: str | None = None) -> None:
        """Load ``dump`` into bronze and bring silver up to date with all of bronze.

        Safe to retry after a failure. ``delivery`` identifies the dump's content, which lets a retry
        detect an already published bronze load and skip to the silver step.
        """
        for table, staged in self.refresh_steps(dump, delivery):
            table.publish(staged)

    def refresh_steps(
        self, dump: DataFrame, delivery: str | None = None
    ) -> Iterator[tuple[VersionedTable, Version]]:
        """Lazily stage and yield the pending writes of a refresh. Publish each before requesting the next."""
        if not self._awaits_silver(delivery):
            yield self.bronze, self.bronze.stage_load(dump, delivery=delivery)
        yield self.silver, self._stage_silver(full=False)

    def refresh_silver(self, full: bool = False, **notes: Any) -> Version:
        """Upsert each code's latest valid revision from bronze into silver.

        Only rows appended since the last refresh are processed, provided that gives the same result.
        ``full`` forces reprocessing of all of bronze, which is required after a cleaning rule changes.
        """
        return self.silver.publish(self._stage_silver(full, **notes))

    def publish_gold(self, database: str | None = None) -> None:
        """Rebuild the gold tables from the latest silver version and register their views."""
        version = self.silver.current()
        self.gold.rebuild(self.silver.read(version), silver_version=version.version_no)
        self.gold.register(database)

    def publish_star(self, database: str | None = None) -> None:
        """Refresh the star schema from the latest silver version and register its views."""
        version = self.silver.current()
        self.star.publish(self.silver.read(version), silver_version=version.version_no)
        self.star.register(database)

    def roll_back(self, day: date, database: str | None = None) -> None:
        """Roll back the load of a UTC ``day`` from bronze, silver and published gold, preserving later loads.

        Only the codes in that load are reprocessed, and only the files containing them are rewritten.
        Safe to retry after a failure.
        """
        if self.bronze.retract(day).version_no != self._bronze_seen_by_silver():
            self.refresh_silver()
        if self.gold.is_behind(self.silver.current()):
            self.publish_gold(database)
        if self.star.is_behind(self.silver.current()):
            self.publish_star(database)

    def history(self) -> DataFrame:
        """Return the version history of bronze and silver."""
        return union_all(
            table.history().select(F.lit(name).alias("layer"), "*")
            for name, table in self.layers.items()
        )

    def status(self) -> DataFrame:
        """Return each layer's current row count, distinct code count and latest modification time."""
        modified_by_layer = {"bronze": modified_seconds(), "silver": F.col(MODIFIED)}
        return union_all(
            table.read().agg(
                F.lit(name).alias("layer"),
                F.count("*").alias("n_rows"),
                F.count_distinct(CODE).alias("n_codes"),
                F.max(modified_by_layer[name]).alias("max_modified_t"),
            )
            for name, table in self.layers.items()
        )

    def _stage_silver(self, full: bool, **notes: Any) -> Version:
        """Stage the next silver version using the cheapest strategy valid for the unprocessed bronze changes."""
        bronze = self.bronze.current()
        silver = self.silver.latest()
        processed_version_no = self._bronze_seen_by_silver()
        processed_version = (
            None
            if processed_version_no is None
            else self.bronze.version(processed_version_no)
        )
        writes = self.bronze.writes_since(
            -1 if processed_version_no is None else processed_version_no
        )
        # Silver mirrors bronze as long as it contains exactly the latest valid bronze revision of each code.
        mirrors_bronze = silver is None or silver.notes.get("mirrors_bronze", False)
        notes |= {"bronze_version": bronze.version_no, "mirrors_bronze": mirrors_bronze}

        retracted = [
            self.bronze.read_retracted(write)
            for write in writes
            if "retracted_day" in write.notes
        ]
        if retracted and silver:
            remaining = self.bronze.read(bronze)
            changed = (
                retracted
                if len(retracted) == len(writes) and not full
                else [*retracted, remaining]
            )
            codes = Lookup.of(union_all(df.select(CODE) for df in changed).distinct())
            return self.silver.stage_replace(
                codes, get_latest_revisions(codes.matches_in(remaining)), **notes
            )

        appended = (
            None
            if full or processed_version is None
            else self.bronze.read_appended(processed_version, bronze)
        )
        if appended is not None:
            n_appended = bronze.n_rows - processed_version.n_rows
            # Rows above the high-water mark supersede all earlier revisions of their code.
            all_above_watermark = all(
                write.notes.get("is_above_mark") for write in writes
            )
            if not n_appended:
                return self.silver.stage_again(silver, "unchanged", **notes)
            if (
                all_above_watermark or mirrors_bronze
            ) and n_appended <= _SMALL_LOAD_SHARE * silver.n_rows:
                return self.silver.stage_patch(
                    get_latest_revisions(appended),
                    None if all_above_watermark else if_better,
                    **notes,
                )
            if all_above_watermark:
                return self.silver.stage_upsert(
                    get_latest_revisions(appended), is_unique=True, **notes
                )
            if mirrors_bronze:
                return self.silver.stage_best(get_valid_revisions(appended), **notes)

        staged = self.silver.stage_upsert(
            get_latest_revisions(self.bronze.read(bronze)), is_unique=True
        )
        is_all_from_bronze = staged.n_inserted + staged.n_updated == staged.n_rows
        return replace(
            staged,
            notes={**notes, "mirrors_bronze": mirrors_bronze and is_all_from_bronze},
        )

    def _bronze_seen_by_silver(self) -> int | None:
        """Return the bronze version number that the latest silver version was refreshed from, if any."""
        silver = self.silver.latest()
        return silver.notes.get("bronze_version") if silver else None

    def _awaits_silver(self, delivery: str | None) -> bool:
        """Return whether ``delivery`` is the latest bronze load and has not yet been applied to silver."""
        bronze = self.bronze.latest()
        if (
            delivery is None
            or bronze is None
            or bronze.notes.get("delivery") != delivery
        ):
            return False
        return self._bronze_seen_by_silver() != bronze.version_no


def run(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Ingest the dump files in the ``source`` directory into the lakehouse at ``root`` and return its silver table."""
    lakehouse = Lakehouse(spark, root)
    lakehouse.run(source)
    return lakehouse.silver.read()
