WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY product_asin) AS size
    FROM (SELECT DISTINCT product_asin, customer_id FROM reviews) QUALIFY size >= 5
)
SELECT a.product_asin AS product1_asin, b.product_asin AS product2_asin, count(*) AS shared_reviewers,
       count(*) / (min(a.size + b.size) - count(*)) AS jaccard
FROM audiences a JOIN audiences b USING (customer_id)
WHERE a.product_asin < b.product_asin GROUP BY ALL HAVING jaccard >= 0.5
