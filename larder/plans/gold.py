"""Jobs that publish gold tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.layers import gold, star
from larder.layers.cleaning import newest_revisions, get_latest_revisions
from larder.layers.silver import if_newer
from larder.plans.workspace import create_scratch_lakehouse
from larder.schema import BRANDS, COUNTRIES, GRADE
from larder.sources.catalogue import product_dump, silver_products


def gold_brand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish mean nutrients per brand and country with at least three products, ranked by ascending sugar content."""
    return _publish_gold_table(spark, data_dir, gold.BRAND_PROFILE)


def gold_grade_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the number of products per country and nutrition grade."""
    return _publish_gold_table(spark, data_dir, gold.GRADE_BY_COUNTRY)


def gold_ingredients_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten most common ingredients of each nutrition grade."""
    return _publish_gold_table(spark, data_dir, gold.INGREDIENTS_BY_GRADE)


def dump_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers from one dump; return the keys and counts of the gold tables, queried by name."""
    lakehouse = create_scratch_lakehouse(spark)
    commit = lakehouse.bronze.load(product_dump(spark, data_dir))
    lakehouse.silver.upsert(
        newest_revisions(lakehouse.bronze.read(commit), commit.n_rows)
    )
    lakehouse.publish_gold()
    keys_by_table = {
        gold.BRAND_PROFILE: (BRANDS, COUNTRIES),
        gold.GRADE_BY_COUNTRY: (COUNTRIES, GRADE),
        gold.INGREDIENTS_BY_GRADE: (GRADE, "ingredient"),
    }
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{table_name}' AS gold_table, {first_key} AS first_key, {second_key} AS second_key, n_products FROM {table_name}"
            for table_name, (first_key, second_key) in keys_by_table.items()
        )
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dump into silver and update the grade-by-country counts using only the changed rows."""
    lakehouse = create_scratch_lakehouse(spark, silver_from=data_dir)
    silver = lakehouse.silver
    base_commit = lakehouse.silver.current()
    lakehouse.gold.rebuild(
        silver.read(base_commit),
        [gold.GRADE_BY_COUNTRY],
        silver_version=base_commit.version_no,
    )
    revisions = get_latest_revisions(product_dump(spark, data_dir))
    merge_commit = silver.upsert(
        revisions, if_newer, remember=gold.COUNTRY_AND_GRADE, is_unique=True
    )
    return lakehouse.gold.apply_changes(
        silver.changes(merge_commit), merge_commit.version_no
    )


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema before and after an upsert; return each dimension member's IDs and product counts."""
    lakehouse = create_scratch_lakehouse(spark, silver_from=data_dir)
    lakehouse.star.publish(lakehouse.silver.read())
    counts_before = lakehouse.star.member_counts().toDF(
        *star.MEMBER_KEY, "old_member_id", "n_before"
    )
    lakehouse.silver.upsert(
        get_latest_revisions(product_dump(spark, data_dir)), if_newer, is_unique=True
    )
    lakehouse.publish_star()
    comparison = lakehouse.star.member_counts().join(
        counts_before, star.MEMBER_KEY, "left"
    )
    count_cols = (
        F.zeroifnull("n_before").alias("n_before"),
        F.col("n_products").alias("n_after"),
    )
    return comparison.select(
        *star.MEMBER_KEY, star.MEMBER_ID, "old_member_id", *count_cols
    )


def _publish_gold_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    gold_tables = create_scratch_lakehouse(spark).gold
    gold_tables.rebuild(silver_products(spark, data_dir), [table_name])
    return gold_tables.table(table_name).read()
