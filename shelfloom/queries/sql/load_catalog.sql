WITH {{with_loaded_dump}}
SELECT 'products' AS table_name, count(*) AS row_count FROM loaded_products
UNION ALL SELECT 'reviews', count(*) FROM loaded_reviews
UNION ALL SELECT 'categories', count(*) FROM loaded_categories
UNION ALL SELECT 'category_hierarchy', count(*) FROM loaded_hierarchy
UNION ALL SELECT 'product_category', count(*) FROM loaded_links
UNION ALL SELECT 'related_products', count(*) FROM loaded_pairs
UNION ALL SELECT 'rejects', (SELECT count(fault) FROM kept) + count(r.fault)
          FROM checked_reviews r JOIN sound USING (file_name, record_no)
