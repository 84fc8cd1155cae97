WITH {{with_valid_reviews}},
credited AS (
    SELECT product_asin, category_id FROM product_category
    UNION ALL
    SELECT product_asin, parent_category_id FROM product_category JOIN category_hierarchy ON child_category_id = category_id
)
SELECT category_id, count(*) AS pooled_reviews, (200 * sum(helpful) + count(*)) // (2 * count(*)) / 100 AS avg_helpful
FROM valid JOIN credited USING (product_asin) WHERE rating >= 3 GROUP BY ALL
