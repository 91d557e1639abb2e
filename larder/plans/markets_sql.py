"""DuckDB SQL equivalents of the :mod:`larder.plans.markets` reports."""

from larder.plans.cleaning_sql import (
    NUTRIENT_COLUMNS_SQL,
    REJECTION_REASON,
    pieces,
    typed_products,
)
from larder.schema import NUTRIENTS


def unnest_distinct_items(text_expr: str) -> str:
    return f"unnest(list_distinct({pieces(text_expr)}))"


MARKET_GRADE_MIX_SQL = f"""
SELECT country, count(*) AS n_products,
    {", ".join(f"count(*) FILTER (nutriscore_grade = '{grade}') AS n_{grade}" for grade in "abcde")},
    n_products - (n_a + n_b + n_c + n_d + n_e) AS n_ungraded,
    (n_a + n_b) / nullif(n_products - n_ungraded, 0) AS share_ab
FROM (SELECT nutriscore_grade, {unnest_distinct_items("countries_en")} AS country FROM silver_products)
GROUP BY country"""

MARKET_BEST_BRANDS_SQL = f"""
SELECT country, brand, count(*) AS n_products, sum(strpos('abcde', nutriscore_grade)) / count(*) AS avg_points,
    row_number() OVER (PARTITION BY country ORDER BY avg_points, n_products DESC, brand)::INT AS rank_no
FROM (
    SELECT *, {unnest_distinct_items("lower(brands)")} AS brand
    FROM (SELECT nutriscore_grade, brands, {unnest_distinct_items("countries_en")} AS country FROM silver_products))
WHERE nutriscore_grade IN ('a', 'b', 'c', 'd', 'e')
GROUP BY country, brand HAVING count(*) >= 3 QUALIFY rank_no <= 10"""

NUTRITION_CUBE_SQL = """
SELECT ['group_grade', 'group', 'grade', 'total'][grouping(food_groups_en, nutriscore_grade) + 1] AS grain,
    food_groups_en, nutriscore_grade, count(*) AS n_products, count(DISTINCT brands) AS n_brands,
    avg(energy_kcal_100g) AS avg_energy_kcal, avg(sugars_100g) AS avg_sugars, avg(salt_100g) AS avg_salt
FROM silver_products GROUP BY CUBE (food_groups_en, nutriscore_grade) HAVING count(*) > 0"""

CATEGORY_BENCHMARKS_SQL = f"""
WITH listed AS (
    SELECT {unnest_distinct_items("categories_en")} AS category, {NUTRIENT_COLUMNS_SQL} FROM silver_products
), quartiles AS (
    SELECT category, nutrient, list(amount ORDER BY amount) AS amounts, count(*) AS n_values,
        amounts[(n_values + 3) // 4] AS p25, amounts[(n_values + 1) // 2] AS p50,
        amounts[(3 * n_values + 3) // 4] AS p75
    FROM listed UNPIVOT (amount FOR nutrient IN ({NUTRIENT_COLUMNS_SQL})) GROUP BY category, nutrient
)
SELECT * EXCLUDE (amounts), len(list_filter(amounts, lambda amount:
    round(amount, 6) < round(p25 - 3 * (p75 - p25), 6) OR round(amount, 6) > round(p75 + 3 * (p75 - p25), 6)
)) AS n_unusual
FROM quartiles"""

LABEL_COMPARISON_SQL = f"""
WITH products AS (SELECT *, coalesce({pieces("labels_en")}, []) AS labels FROM silver_products)
SELECT food_groups_en, label_name, count(*) FILTER (has_it) AS n_with, count(*) FILTER (NOT has_it) AS n_without,
    avg(sugars_100g) FILTER (has_it) AS avg_sugars_with, avg(sugars_100g) FILTER (NOT has_it) AS avg_sugars_without,
    avg(salt_100g) FILTER (has_it) AS avg_salt_with, avg(salt_100g) FILTER (NOT has_it) AS avg_salt_without
FROM (
    SELECT *, list_contains(labels, label_name) AS has_it
    FROM products
    JOIN (SELECT DISTINCT food_groups_en, unnest(labels) AS label_name FROM products) USING (food_groups_en))
GROUP BY ALL"""


def _parse_metric_amount(text_expr: str) -> str:
    number = r"([0-9]+(?:\.[0-9]+|,[0-9][0-9]?)?)"
    pattern = rf"(?:^|[^0-9.,/-])(?:{number} *[x×*] *)?{number} *([mk]?g|[mcd]?l)(?: *[x×*] *{number}|\PL|$)"
    ambiguous_pattern = r"[0-9][\p{Zs}''’][0-9]|[x×*] *[0-9].*[x×*] *[0-9]"
    prefix_count, amount, unit, suffix_count = (
        f"regexp_extract(lower({text_expr}), '{pattern}', {group})"
        for group in (1, 2, 3, 4)
    )
    prefix_count, amount, suffix_count = (
        f"TRY_CAST(replace({expr}, ',', '.') AS DOUBLE)"
        for expr in (prefix_count, amount, suffix_count)
    )
    return f"""CASE WHEN NOT regexp_matches(lower({text_expr}), '{ambiguous_pattern}')
        THEN coalesce({prefix_count}, 1) * {amount} * coalesce({suffix_count}, 1)
        * CASE {unit} WHEN 'mg' THEN 0.001 WHEN 'cl' THEN 10 WHEN 'dl' THEN 100 WHEN 'l' THEN 1000 WHEN 'kg' THEN 1000
            ELSE 1 END END"""


SERVING_NUTRITION_SQL = f"""
SELECT code, last_modified_t, {_parse_metric_amount("serving_size")} AS serving_amount,
    {_parse_metric_amount("quantity")} / serving_amount AS servings_per_pack,
    {", ".join(f"{name} * serving_amount / 100 AS {name.replace('100g', 'serving')}" for name in NUTRIENTS)}
FROM {typed_products("product_dump", also="quantity, serving_size")}
WHERE {REJECTION_REASON} IS NULL AND serving_amount > 0"""
