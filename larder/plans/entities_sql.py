"""DuckDB reference queries for :mod:`larder.plans.entities`, using recursive CTEs."""

from larder.plans.cleaning_sql import pieces

CATEGORY_ANCESTORS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest(path[2:]) AS child, unnest(path[:-2]) AS parent
    FROM (SELECT {pieces("categories_en")} AS path FROM silver_products) WHERE len(path) > 1
), paths(category, ancestor, n_steps) USING KEY (category, ancestor) AS (
    SELECT child, parent, 1 FROM links
    UNION ALL
    SELECT DISTINCT p.category, links.parent, p.n_steps + 1
    FROM paths AS p JOIN links ON links.child = p.ancestor
    ANTI JOIN recurring.paths AS known ON known.category = p.category AND known.ancestor = links.parent
)
SELECT * FROM paths WHERE category <> ancestor"""

# Connected components over ties(node, tie): label each node with the smallest node reachable via shared tie values.
_COMPONENTS_CTE = """
reached(node, other) AS (
    SELECT node, node FROM ties
    UNION
    SELECT reached.node, far.node
    FROM reached JOIN ties AS near ON near.node = reached.other JOIN ties AS far ON far.tie = near.tie
), components AS (
    SELECT node, min(other) AS smallest, count(*) AS size FROM reached GROUP BY node
)"""

BRAND_FAMILIES_SQL = f"""
WITH RECURSIVE listings AS (
    SELECT unnest(names) AS node, names AS tie
    FROM (SELECT list_sort(list_distinct({pieces("lower(brands)")})) AS names FROM silver_products)
), ties AS (SELECT DISTINCT * FROM listings), {_COMPONENTS_CTE}
SELECT node AS brand, smallest AS family_brand, size AS n_brands, count(*) AS n_products
FROM components JOIN listings USING (node) GROUP BY ALL"""

DUPLICATE_PRODUCT_GROUPS_SQL = f"""
WITH RECURSIVE ties AS (
    SELECT DISTINCT * FROM (
        SELECT code AS node, [ltrim(trim(code, ' '), '0')] AS tie FROM silver_products WHERE tie <> ['']
        UNION ALL
        SELECT code, [lower(trim(product_name, ' ')), lower(trim(brands, ' '))]
        FROM silver_products WHERE brands IS NOT NULL)
), {_COMPONENTS_CTE}
SELECT node AS code, smallest AS group_code, size AS n_codes FROM components WHERE size > 1"""
