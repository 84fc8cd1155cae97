WITH {{with_valid_reviews}}
SELECT product_asin, row_number() OVER (
           PARTITION BY product_asin
           ORDER BY helpful DESC, rating DESC, votes DESC, review_date, customer_id, feed_seq NULLS FIRST
       ) AS review_rank, rating, helpful, votes, customer_id, review_date, feed_seq IS NOT NULL AS from_feed
FROM (SELECT * FROM valid UNION ALL BY NAME SELECT * FROM reviews)
WHERE product_asin IN (SELECT product_asin FROM valid) QUALIFY review_rank <= 5
