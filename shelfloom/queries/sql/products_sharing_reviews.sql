WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_asin) AS size FROM (SELECT DISTINCT * EXCLUDE (review_id) FROM reviews)
)
SELECT a.product_asin AS product1_asin, b.product_asin AS product2_asin, count(*) AS shared_reviews,
       count(*) / min(least(a.size, b.size)) AS containment
FROM contents a JOIN contents b USING (customer_id, review_date, rating, votes, helpful)
WHERE a.product_asin < b.product_asin GROUP BY ALL HAVING shared_reviews >= 3
