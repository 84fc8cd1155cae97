WITH credited AS (
    SELECT product_asin, category_id FROM product_category
    UNION ALL
    SELECT product_asin, parent_category_id FROM product_category JOIN category_hierarchy ON child_category_id = category_id
)
SELECT category_name, (200 * sum(helpful) + count(*)) // (2 * count(*)) / 100 AS avg_helpful,
       count(*) AS pooled_reviews
FROM reviews JOIN credited USING (product_asin) JOIN categories USING (category_id) WHERE rating >= 3
GROUP BY category_id, category_source_id, category_name ORDER BY avg_helpful DESC, category_source_id LIMIT 5
