"""Graph analysis and entity resolution: the category hierarchy, brand families and duplicate products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import distinct_items, list_items
from larder.operators.columns import with_columns_no_inline
from larder.operators.graph import connected_components, shortest_paths
from larder.operators.skew import Lookup
from larder.schema import BRANDS, CATEGORIES, CODE, NAME


def build_category_ancestors(silver: DataFrame) -> DataFrame:
    """Return each category's ancestors and their distances, derived from the partial category paths on products."""
    paths = with_columns_no_inline(
        silver.select(CATEGORIES).distinct(), {"path": list_items(F.col(CATEGORIES))}
    )
    edges = (
        paths.select("path", F.posexplode("path").alias("place", "source"))
        .where(F.col("place") > 0)
        .select("source", F.get("path", F.col("place") - 1).alias("target"))
    )
    return shortest_paths(edges).toDF("category", "ancestor", "n_steps")


def find_brand_families(silver: DataFrame) -> DataFrame:
    """Assign each lowercased brand to a family: a connected component of brands that co-occur on products."""
    brand_lists = with_columns_no_inline(
        silver.groupBy(BRANDS).count(), {"names": distinct_items(F.lower(BRANDS))}
    )
    # An edge from each brand to the first in its list connects the list without generating all pairs.
    listings = brand_lists.select(
        F.explode("names").alias("brand"),
        F.get("names", 0).alias("first_brand"),
        "count",
    )
    families = connected_components(
        listings.select("brand", "first_brand").toDF("a", "b")
    )
    return (
        listings.groupBy("brand")
        .agg(F.sum("count").alias("n_products"))
        .join(families.withColumnRenamed("node", "brand"), "brand", "left")
        .select(
            "brand",
            F.coalesce("smallest", "brand").alias("family_brand"),
            F.coalesce("n_nodes", F.lit(1)).alias("n_brands"),
            "n_products",
        )
    )


def find_duplicate_groups(silver: DataFrame) -> DataFrame:
    """Return the codes of duplicate products, each with its group's smallest code and size.

    Codes match if they differ only in padding, or if they share a name and brands ignoring case
    and surrounding spaces. Matches are transitive. Each code is linked to the smallest code with the
    same match key, so a key shared by n codes produces n edges rather than n squared.
    """

    def normalize(name: str) -> Column:
        return F.lower(F.trim(name))

    # A match key is a string: the unpadded code, or name and brands prefixed by the name's length to avoid ambiguity.
    unpadded_code = F.nullif(F.ltrim(F.trim(CODE), F.lit("0")), F.lit(""))
    code_key = F.concat(F.lit("code "), unpadded_code)
    name_key = F.concat(
        F.length(normalize(NAME)).cast("string"),
        F.lit(" "),
        normalize(NAME),
        normalize(BRANDS),
    )
    match_keys = silver.select(
        CODE, F.explode(F.array(code_key, name_key)).alias("trait")
    ).where(F.isnotnull("trait"))
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(F.min(CODE).alias("least_code"), F.max(CODE).alias("greatest_code"))
        .where(F.col("least_code") != F.col("greatest_code"))
        .drop("greatest_code")
    )
    edges = (
        Lookup.of(shared_keys)
        .join_to(match_keys, ["trait"])
        .select(CODE, "least_code")
        .toDF("a", "b")
    )
    return connected_components(edges).toDF(CODE, "group_code", "n_codes")
