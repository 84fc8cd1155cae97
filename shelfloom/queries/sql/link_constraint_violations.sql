WITH nodes AS (
    SELECT f.*, coalesce(own.category_id, -1) AS own_id, coalesce(parent.category_id, -1) AS parent_id
    FROM (SELECT DISTINCT * FROM category_feed) f
    LEFT JOIN categories own ON own.category_source_id = f.category_source_id
    LEFT JOIN categories parent ON parent.category_source_id = f.parent_source_id
),
edges(a, b) AS (
    SELECT * FROM category_hierarchy UNION ALL SELECT parent_id, own_id FROM nodes WHERE parent_source_id IS NOT NULL
),
links(a, b) AS (SELECT * FROM product_category UNION ALL SELECT product_asin, own_id FROM nodes),
pairs(a, b) AS (
    SELECT * FROM related_products
    UNION ALL SELECT asin, unnest(similar_asins) FROM (SELECT DISTINCT * FROM product_feed)
),
checked(table_name, a, b, a_known, b_known, breaks_check) AS (
    SELECT 'category_hierarchy', a::VARCHAR, b::VARCHAR, a IN (SELECT category_id FROM categories),
           b IN (SELECT category_id FROM categories), a = b FROM edges
    UNION ALL SELECT 'product_category', a, b::VARCHAR, a IN (SELECT asin FROM products),
           b IN (SELECT category_id FROM categories), false FROM links
    UNION ALL SELECT 'related_products', a, b, a IN (SELECT asin FROM products),
           b IN (SELECT asin FROM products), a >= b FROM pairs
),
counted AS (
    SELECT table_name, count(checked.table_name) FILTER (a IS NULL OR b IS NULL) AS not_null,
           count(a || b) - count(DISTINCT (a, b)) FILTER (a || b IS NOT NULL) AS primary_key,
           count(a) FILTER (NOT a_known) AS first_foreign_key,
           count(b) FILTER (NOT b_known) AS second_foreign_key,
           count(*) FILTER (breaks_check) AS "check"
    FROM (SELECT unnest(['category_hierarchy', 'product_category', 'related_products']) AS table_name) names
    LEFT JOIN checked USING (table_name) GROUP BY table_name
)
SELECT * FROM counted
UNPIVOT (violations FOR rule_name IN (not_null, primary_key, first_foreign_key, second_foreign_key, "check"))
