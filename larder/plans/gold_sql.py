"""DuckDB SQL equivalents of the :mod:`larder.plans.gold` jobs. The star schema query omits surrogate keys."""

from larder.plans.cleaning_sql import (
    FLAT_SILVER,
    deduplicate_by_keys,
    latest_with_ties,
    pieces,
)
from larder.plans.silver_sql import SILVER_MERGE_NEWER_SQL

GOLD_BRAND_PROFILE_SQL = """
SELECT brands, countries_en, count(*) AS n_products, avg(energy_kcal_100g) AS avg_energy_kcal,
    avg(fat_100g) AS avg_fat, avg(saturated_fat_100g) AS avg_saturated_fat,
    avg(carbohydrates_100g) AS avg_carbohydrates, avg(sugars_100g) AS avg_sugars,
    avg(proteins_100g) AS avg_proteins, avg(salt_100g) AS avg_salt,
    row_number() OVER (ORDER BY round(avg(sugars_100g), 6) NULLS LAST, brands, countries_en) AS rank_no
FROM silver_products
WHERE brands IS NOT NULL AND countries_en IS NOT NULL
GROUP BY brands, countries_en HAVING count(*) >= 3"""

GOLD_GRADE_BY_COUNTRY_SQL = """
SELECT countries_en, nutriscore_grade, count(*) AS n_products FROM silver_products GROUP BY ALL"""

GOLD_INGREDIENTS_BY_GRADE_SQL = """
SELECT nutriscore_grade, ingredient, count(*) AS n_products,
    row_number() OVER (PARTITION BY nutriscore_grade ORDER BY count(*) DESC, ingredient)::INT AS rank_no
FROM (SELECT nutriscore_grade, unnest(list_distinct(ingredients_tags)) AS ingredient FROM silver_products)
WHERE nutriscore_grade IS NOT NULL AND ingredient <> ''
GROUP BY nutriscore_grade, ingredient QUALIFY rank_no <= 10"""

DUMP_TO_GOLD_SQL = f"""
WITH silver_products AS (
    SELECT * REPLACE (string_split(ingredients_tags, ',') AS ingredients_tags) FROM {latest_with_ties("product_dump")})
SELECT 'gold_brand_profile' AS gold_table, brands AS first_key, countries_en AS second_key, n_products
FROM ({GOLD_BRAND_PROFILE_SQL})
UNION ALL
SELECT 'gold_grade_by_country', countries_en, nutriscore_grade, n_products FROM ({GOLD_GRADE_BY_COUNTRY_SQL})
UNION ALL
SELECT 'gold_ingredients_by_grade', nutriscore_grade, ingredient, n_products FROM ({GOLD_INGREDIENTS_BY_GRADE_SQL})"""

GOLD_INCREMENTAL_REFRESH_SQL = f"""
SELECT countries_en, nutriscore_grade, count(*) FILTER (merge_action = 'before') AS n_before,
    n_before - count(*) FILTER (merge_action = 'kept') AS n_removed,
    count(*) FILTER (merge_action IN ('updated', 'inserted')) AS n_added,
    count(*) FILTER (merge_action <> 'before') AS n_after
FROM (
    SELECT countries_en, nutriscore_grade, 'before' AS merge_action FROM silver_products
    UNION ALL
    SELECT countries_en, nutriscore_grade, merge_action FROM ({SILVER_MERGE_NEWER_SQL}))
GROUP BY countries_en, nutriscore_grade"""


def _member_counts(silver_table: str) -> str:
    return f"""(
    SELECT dimension_name, member_name, count(DISTINCT code) AS n
    FROM (
        SELECT code, dimension_name, unnest({pieces("listed")}) AS member_name
        FROM (
            SELECT code, unnest(['brand', 'country', 'category', 'label', 'ingredient']) AS dimension_name,
                unnest([brands, countries_en, categories_en, labels_en, ingredients_tags]) AS listed
            FROM {deduplicate_by_keys(silver_table)}))
    GROUP BY ALL)"""


STAR_MEMBER_COUNTS_SQL = f"""
SELECT dimension_name, member_name, coalesce(earlier.n, 0) AS n_before, coalesce(later.n, 0) AS n_after
FROM {_member_counts(FLAT_SILVER)} AS earlier
FULL JOIN {_member_counts(f"({SILVER_MERGE_NEWER_SQL})")} AS later USING (dimension_name, member_name)"""
