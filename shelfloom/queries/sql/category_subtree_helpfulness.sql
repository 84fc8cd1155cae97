WITH members AS (
    SELECT DISTINCT ancestor_id AS category_id, product_asin
    FROM ({{category_closure}}) JOIN product_category ON product_category.category_id = descendant_id
)
SELECT category_id, count(DISTINCT product_asin) AS product_count, count(helpful) AS positive_reviews,
       (200 * sum(helpful) + count(helpful)) // (2 * nullif(count(helpful), 0)) / 100 AS avg_helpful
FROM categories LEFT JOIN members USING (category_id)
LEFT JOIN (SELECT * FROM reviews WHERE rating >= 3) USING (product_asin)
GROUP BY category_id
