"""Brute-force DuckDB SQL equivalents of the :mod:`larder.plans.ingredients` jobs, plus exact tag counts."""

from larder.plans.cleaning_sql import missing, parse_tags

_RECIPES_CTE = """
recipes AS (
    SELECT row_number() OVER () AS id, nutriscore_grade,
        list_sort(list_filter(list_distinct(ingredients_tags), lambda tag: tag <> '')) AS recipe
    FROM silver_products WHERE len(recipe) > 0
), listings AS MATERIALIZED (
    SELECT id, nutriscore_grade, unnest(recipe) AS ingredient FROM recipes
)"""

PRODUCT_INGREDIENTS_SQL = f"""
SELECT code, last_modified_t, tag_no::INT AS tag_no,
    nullif(regexp_extract(tag, '^([a-z][a-z]):', 1), '') AS tag_language,
    CASE WHEN tag_language IS NULL THEN tag ELSE substr(tag, 4) END AS ingredient
FROM (
    SELECT code, last_modified_t, generate_subscripts(string_split(ingredients_tags, ','), 1) AS tag_no,
        trim(unnest(string_split(ingredients_tags, ',')), ' ') AS tag
    FROM product_dump WHERE NOT {missing("code")} AND NOT {missing("ingredients_tags")})"""

EXACT_TAG_COUNTS_SQL = f"""
SELECT ingredient, count(*) AS n_tags
FROM (
    SELECT unnest({parse_tags("ingredients_tags")}) AS ingredient
    FROM bronze_products WHERE NOT {missing("ingredients_tags")})
WHERE ingredient <> '' GROUP BY ALL"""

INGREDIENT_PAIRS_SQL = f"""
WITH {_RECIPES_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY ingredient) AS n FROM listings)
SELECT a.ingredient AS ingredient_a, b.ingredient AS ingredient_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(*) FROM recipes) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b ON a.id = b.id AND a.ingredient < b.ingredient
GROUP BY a.ingredient, b.ingredient, a.n, b.n HAVING count(*) >= 5"""

FREQUENT_INGREDIENT_SETS_SQL = f"""
WITH RECURSIVE {_RECIPES_CTE}, holdings AS (
    SELECT id, [ingredient] AS members FROM listings
    UNION ALL
    SELECT id, list_append(members, ingredient)
    FROM holdings JOIN listings USING (id)
    WHERE ingredient > members[-1] AND len(members) < 5
    QUALIFY count(*) OVER (PARTITION BY members, ingredient) >= greatest(10, (SELECT count(*) / 200 FROM recipes))
)
SELECT array_to_string(members, ',') AS ingredient_set, len(members)::INT AS n_ingredients, count(*) AS n_products,
    count(*) / (SELECT count(*) FROM recipes) AS support
FROM holdings WHERE len(members) > 1 GROUP BY members"""

INGREDIENT_GRADE_LIFT_SQL = f"""
WITH {_RECIPES_CTE}, sizes AS (
    SELECT nutriscore_grade, count(*) AS n_grade, sum(count(*)) OVER () AS n_all
    FROM recipes WHERE nutriscore_grade IS NOT NULL GROUP BY nutriscore_grade
), counts AS (
    SELECT nutriscore_grade, ingredient, count(*) AS n_in_grade,
        (sum(count(*)) OVER (PARTITION BY ingredient))::BIGINT AS n_overall
    FROM listings WHERE nutriscore_grade IS NOT NULL GROUP BY nutriscore_grade, ingredient
)
SELECT counts.*, (n_in_grade / n_grade) / (n_overall / n_all) AS lift, row_number() OVER (
    PARTITION BY nutriscore_grade ORDER BY n_in_grade / n_overall DESC, n_in_grade DESC, ingredient)::INT AS rank_no
FROM counts JOIN sizes USING (nutriscore_grade) WHERE n_overall >= 10 QUALIFY rank_no <= 10"""

SIMILAR_RECIPES_SQL = f"""
WITH {_RECIPES_CTE}, different AS MATERIALIZED (
    SELECT recipe, array_to_string(recipe, ',') AS text, count(*) AS n, row_number() OVER (ORDER BY text) AS id
    FROM recipes WHERE len(recipe) >= 8 GROUP BY recipe
), members AS (
    SELECT id, len(recipe) AS size, unnest(recipe) AS ingredient FROM different
), pairs AS (
    SELECT a.id AS id_a, b.id AS id_b, count(*) AS shared, a.size + b.size - count(*) AS either
    FROM members AS a JOIN members AS b ON a.ingredient = b.ingredient AND a.id < b.id
    WHERE 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
    GROUP BY a.id, b.id, a.size, b.size
)
SELECT a.text AS recipe_a, b.text AS recipe_b, shared / either AS similarity, a.n AS n_products_a, b.n AS n_products_b
FROM pairs JOIN different AS a ON a.id = id_a JOIN different AS b ON b.id = id_b
WHERE 5 * shared >= 4 * either"""
