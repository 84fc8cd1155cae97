WITH merged_products AS ({{upsert_products}}),
merged_categories AS ({{insert_new_categories}}),
stored(table_name, rows_before) AS (
    SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'categories', count(*) FROM categories
    UNION ALL SELECT 'category_hierarchy', count(*) FROM category_hierarchy
    UNION ALL SELECT 'product_category', count(*) FROM product_category
    UNION ALL SELECT 'reviews', count(*) FROM reviews
    UNION ALL SELECT 'related_products', count(*) FROM related_products
),
-- The later steps see the products and categories that the first two left.
products AS (SELECT * FROM merged_products),
categories AS (SELECT * FROM merged_categories),
final(table_name, rows_after) AS (
    SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'categories', count(*) FROM categories
    UNION ALL SELECT 'category_hierarchy',
        (SELECT count(*) FROM category_hierarchy) + count(parent_category_id) FROM categories WHERE is_new
    UNION ALL SELECT 'product_category',
        (SELECT count(*) FROM product_category) + count(*) FROM ({{insert_new_product_category}}) WHERE is_new
    UNION ALL SELECT 'reviews', count(*) FROM ({{append_reviews}})
    UNION ALL SELECT 'related_products',
        (SELECT count(*) FROM related_products) + count(*) FROM ({{insert_new_related_products}}) WHERE is_new
)
SELECT table_name, rows_before, rows_after - rows_before AS rows_added, rows_after
FROM stored JOIN final USING (table_name)
