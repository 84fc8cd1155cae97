WITH {{with_valid_reviews}}
SELECT product_asin, review_date, count(feed_seq) AS new_reviews, count(*) AS review_count,
       (200 * sum(rating) + count(*)) // (2 * count(*)) / 100 AS avg_rating
FROM (SELECT * FROM valid UNION ALL BY NAME SELECT * FROM reviews) GROUP BY ALL HAVING new_reviews > 0
