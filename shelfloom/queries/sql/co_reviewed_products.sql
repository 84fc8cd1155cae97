WITH audiences AS (SELECT DISTINCT product_asin, customer_id FROM reviews),
shared AS (
    SELECT a.product_asin, b.product_asin AS other_asin, count(*) AS shared_reviewers
    FROM audiences a JOIN audiences b USING (customer_id)
    WHERE a.product_asin <> b.product_asin GROUP BY ALL HAVING shared_reviewers >= 3
)
SELECT product_asin,
       row_number() OVER (PARTITION BY product_asin ORDER BY shared_reviewers DESC, other_asin) AS other_rank,
       other_asin, shared_reviewers,
       list_sort([product_asin, other_asin])
           IN (SELECT list_sort([product1_asin, product2_asin]) FROM related_products) AS is_related
FROM shared QUALIFY other_rank <= 5
