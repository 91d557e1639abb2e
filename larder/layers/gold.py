"""Gold: small aggregates of silver for SQL users and dashboards."""

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.names import quoted
from larder.functions.numbers import total
from larder.functions.tags import ingredient_set
from larder.operators.dedupe import top_per_key
from larder.operators.merge import ACTION_COLUMN, PREVIOUS_COLUMN, UPDATED
from larder.operators.ordered import add_global_row_number
from larder.schema import BRANDS, COUNTRIES, GRADE, NUTRIENTS, TAGS
from larder.sources.tables import Version, VersionedTable

BRAND_PROFILE = "gold_brand_profile"
GRADE_BY_COUNTRY = "gold_grade_by_country"
INGREDIENTS_BY_GRADE = "gold_ingredients_by_grade"

COUNTRY_AND_GRADE = (COUNTRIES, GRADE)


def average_name(nutrient: str) -> str:
    """Return the column name for a nutrient's mean, such as ``avg_sugars``."""
    return f"avg_{nutrient.removesuffix('_100g')}"


def brand_profile(silver: DataFrame, min_products: int = 3) -> DataFrame:
    """Compute mean nutrients per brand list and country list (neither is split), ranked by ascending sugar."""
    profiles = (
        silver.dropna(subset=[BRANDS, COUNTRIES])
        .groupBy(BRANDS, COUNTRIES)
        .agg(
            F.count("*").alias("n_products"),
            *(F.avg(name).alias(average_name(name)) for name in NUTRIENTS),
        )
        .where(F.col("n_products") >= min_products)
    )
    # Round to six decimals so the rank does not depend on floating-point summation order.
    order_by = [F.round("avg_sugars", 6).asc_nulls_last(), BRANDS, COUNTRIES]
    return add_global_row_number(profiles, order_by, "rank_no")


def grade_by_country(silver: DataFrame) -> DataFrame:
    """Count products per country list and grade, including groups where either is null."""
    return silver.groupBy(*COUNTRY_AND_GRADE).agg(F.count("*").alias("n_products"))


def ingredients_by_grade(silver: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` ingredients for each grade by product count."""
    counts = (
        silver.where(F.isnotnull(GRADE))
        .select(GRADE, F.explode(ingredient_set(F.col(TAGS))).alias("ingredient"))
        .groupBy(GRADE, "ingredient")
        .agg(F.count("*").alias("n_products"))
    )
    return top_per_key(counts, [GRADE], [F.desc("n_products"), "ingredient"], n)


TABLE_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    BRAND_PROFILE: brand_profile,
    GRADE_BY_COUNTRY: grade_by_country,
    INGREDIENTS_BY_GRADE: ingredients_by_grade,
}


def compute_count_deltas(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the previous, removed, added and new counts per country and grade from a merge's ``changes``."""
    updates = changes.where(F.col(ACTION_COLUMN) == UPDATED)
    removed = updates.select(
        *(f"{PREVIOUS_COLUMN}.{name}" for name in COUNTRY_AND_GRADE),
        F.lit(1).alias("n_removed"),
    )
    added = changes.select(*COUNTRY_AND_GRADE, F.lit(1).alias("n_added"))
    return (
        counts.withColumnRenamed("n_products", "n_before")
        .unionByName(removed, allowMissingColumns=True)
        .unionByName(added, allowMissingColumns=True)
        .groupBy(*COUNTRY_AND_GRADE)
        .agg(
            *(total(name).alias(name) for name in ("n_before", "n_removed", "n_added"))
        )
        .withColumn(
            "n_after", F.col("n_before") - F.col("n_removed") + F.col("n_added")
        )
    )


def is_behind(table: VersionedTable, silver: Version) -> bool:
    """Return whether a gold table is stale, i.e. published from a different silver version."""
    version = table.latest()
    return (
        version is not None and version.notes.get("silver_version") != silver.version_no
    )


def create_view(
    table: VersionedTable,
    name: str,
    database: str | None = None,
    condition: str = "true",
) -> None:
    """Create or replace a view of the table's current version: persistent in ``database`` if given, else temporary."""
    if database is None:
        table.read().where(condition).createOrReplaceTempView(name)
        return
    folders = (quoted(table.folder_path(folder)) for folder in table.current().folders)
    query = " UNION ALL ".join(
        f"SELECT * FROM parquet.{folder} WHERE {condition}" for folder in folders
    )
    table.spark.sql(f"CREATE OR REPLACE VIEW {quoted(database)}.{name} AS {query}")


class GoldTables:
    """The gold tables stored under one root path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/{name}")

    def rebuild(
        self,
        silver: DataFrame,
        names: Iterable[str] = tuple(TABLE_BUILDERS),
        **notes: Any,
    ) -> None:
        """Create or replace gold tables from one silver snapshot. All are staged before any is published."""
        staged = []
        for name in names:
            table = self.table(name)
            staged.append(
                (
                    table,
                    table.stage(
                        TABLE_BUILDERS[name](silver),
                        table.latest(),
                        "overwrite",
                        notes=notes,
                    ),
                )
            )
        for table, version in staged:
            table.publish(version)

    def is_behind(self, silver: Version) -> bool:
        """Return whether any gold table was published from a different silver version."""
        return any(is_behind(self.table(name), silver) for name in TABLE_BUILDERS)

    def register(self, database: str | None = None) -> None:
        """Register the latest tables as views: persistent in ``database`` if given, else temporary."""
        for name in TABLE_BUILDERS:
            create_view(self.table(name), name, database)

    def apply_changes(self, changes: DataFrame, silver_version: int) -> DataFrame:
        """Incrementally update the grade-by-country counts from the merge that produced ``silver_version``.

        ``changes`` must include the previous country and grade. The stored counts must reflect the
        preceding silver version, so that no merge is skipped or applied twice. Returns the result
        of :func:`compute_count_deltas`.
        """
        table = self.table(GRADE_BY_COUNTRY)
        base = table.current()
        if base.notes.get("silver_version") != silver_version - 1:
            raise ValueError(
                f"{table.path} does not reflect silver version {silver_version - 1}; rebuild it"
            )
        deltas = compute_count_deltas(table.read(base), changes)
        counts = deltas.where(F.col("n_after") > 0).select(
            *COUNTRY_AND_GRADE, F.col("n_after").alias("n_products")
        )
        table.publish(
            table.stage(
                counts, base, "refresh", notes={"silver_version": silver_version}
            )
        )
        return deltas
