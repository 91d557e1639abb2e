"""Gold as a star schema, so that SQL users can join on individual brands or countries instead of searching lists.

``gold_products`` has one row per code. ``gold_members`` holds the members of all dimensions, and
``gold_product_members`` is the bridge table between codes and member ids. The members table is
append-only, so an id saved by a dashboard stays valid even when no product references that member.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import distinct_items
from larder.layers.cleaning import best_revision, with_tags_joined
from larder.layers.gold import create_view, is_behind
from larder.operators.ordered import add_global_row_number
from larder.operators.skew import Lookup
from larder.schema import BRANDS, CATEGORIES, CODE, COUNTRIES, LABELS, TAGS
from larder.sources.scratch import materialize, temporary_scratch
from larder.sources.tables import Version, VersionedTable

PRODUCTS = "gold_products"
MEMBERS = "gold_members"
LINKS = "gold_product_members"

# Maps each dimension to its source list column.
DIMENSIONS = {
    "brand": BRANDS,
    "country": COUNTRIES,
    "category": CATEGORIES,
    "label": LABELS,
    "ingredient": TAGS,
}

DIMENSION = "dimension_name"
MEMBER_ID = "member_id"
MEMBER_KEY = [DIMENSION, "member_name"]


def explode_dimension_members(products: DataFrame) -> DataFrame:
    """Return one row per code and dimension member. Members are the trimmed, non-empty items of each list."""
    lists_by_dimension = F.create_map(
        *(
            expr
            for name, source in DIMENSIONS.items()
            for expr in (F.lit(name), F.col(source))
        )
    )
    exploded = with_tags_joined(products).select(
        CODE, F.explode(lists_by_dimension).alias(DIMENSION, "list")
    )
    return exploded.select(
        CODE, DIMENSION, F.explode(distinct_items(F.col("list"))).alias("member_name")
    )


class StarSchema:
    """The product, member and bridge tables stored under one root path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.products = VersionedTable(spark, f"{path}/{PRODUCTS}")
        self.members = VersionedTable(spark, f"{path}/{MEMBERS}")
        self.links = VersionedTable(spark, f"{path}/{LINKS}")

    def publish(self, silver: DataFrame, **notes: Any) -> None:
        """Create or refresh the tables from the latest row for each code.

        Members are published first to preserve the bridge table's referential integrity.
        """
        with temporary_scratch(self.spark):
            staged_products = self.products.stage(
                best_revision(silver), self.products.latest(), "overwrite", notes=notes
            )
            product_members = explode_dimension_members(
                self.products.read(staged_products)
            )
            members = Lookup.of(
                self.members.read(
                    self._add_members(product_members.select(*MEMBER_KEY).distinct())
                )
            )
            links = members.join_to(product_members, MEMBER_KEY).select(
                CODE, MEMBER_ID, DIMENSION
            )
            staged_links = self.links.stage(
                links,
                self.links.latest(),
                "overwrite",
                partition_by=[DIMENSION],
                notes=notes,
            )
        self.products.publish(staged_products)
        self.links.publish(staged_links)

    def is_behind(self, silver: Version) -> bool:
        """Return whether the tables were published from a different silver version."""
        return is_behind(self.links, silver)

    def register(self, database: str | None = None) -> None:
        """Register a view for each table, plus per-dimension views such as ``gold_brand`` and ``gold_product_brand``."""
        for name, table in {
            PRODUCTS: self.products,
            MEMBERS: self.members,
            LINKS: self.links,
        }.items():
            create_view(table, name, database)
        for dimension in DIMENSIONS:
            create_view(
                self.members,
                f"gold_{dimension}",
                database,
                f"{DIMENSION} = '{dimension}'",
            )
            create_view(
                self.links,
                f"gold_product_{dimension}",
                database,
                f"{DIMENSION} = '{dimension}'",
            )

    def member_counts(self) -> DataFrame:
        """Return every member with its id and linked ``n_products``. Later refreshes do not affect the result."""
        counts = self.members.read().join(
            self.links.read().groupBy(MEMBER_ID).count(), MEMBER_ID, "left"
        )
        return counts.select(
            *MEMBER_KEY, MEMBER_ID, F.zeroifnull("count").alias("n_products")
        )

    def _add_members(self, members: DataFrame) -> Version:
        """Append the ``members`` not yet in the table, assigning them sequential surrogate keys."""
        base = self.members.latest()
        new_members = (
            members.join(self.members.read(base), MEMBER_KEY, "anti")
            if base
            else members
        )
        numbered = add_global_row_number(
            materialize(new_members), MEMBER_KEY, MEMBER_ID
        )
        return self.members.append(
            numbered.withColumn(
                MEMBER_ID, F.col(MEMBER_ID) + (base.n_rows if base else 0)
            )
        )
