WITH p AS (SELECT * FROM products UNION ALL BY NAME SELECT DISTINCT * FROM product_feed),
r AS (SELECT * FROM reviews UNION ALL BY NAME SELECT DISTINCT * FROM review_feed),
c AS (
    SELECT category_source_id, category_name FROM categories
    UNION SELECT category_source_id, category_name FROM category_feed
)
SELECT 'products' AS table_name, 'not_null' AS rule_name, count(*) AS violations
    FROM p WHERE asin IS NULL OR title IS NULL OR group_name IS NULL
UNION ALL SELECT 'products', 'max_length', count(*) FROM p WHERE length(asin) > 20
UNION ALL SELECT 'products', 'primary_key', count(asin) - count(DISTINCT asin) FROM p
UNION ALL SELECT 'products', 'unique_source_id', count(*) - count(DISTINCT source_id) FROM p
UNION ALL SELECT 'reviews', 'not_null', count(*) FROM r
    WHERE product_asin IS NULL OR customer_id IS NULL OR rating IS NULL
       OR review_date IS NULL OR votes IS NULL OR helpful IS NULL
UNION ALL SELECT 'reviews', 'max_length', count(*) FROM r WHERE length(product_asin) > 20 OR length(customer_id) > 20
UNION ALL SELECT 'reviews', 'rating_range', count(*) FROM r WHERE rating NOT BETWEEN 1 AND 5
UNION ALL SELECT 'reviews', 'foreign_key', count(product_asin) FROM r ANTI JOIN p ON asin = product_asin
UNION ALL SELECT 'categories', 'not_null', count(*) FROM c WHERE category_name IS NULL
UNION ALL SELECT 'categories', 'unique_source_id', count(*) - count(DISTINCT category_source_id) FROM c
