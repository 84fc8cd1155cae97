SELECT product_asin, review_date, count(*) AS review_count,
       (200 * sum(rating) + count(*)) // (2 * count(*)) / 100 AS avg_rating
FROM reviews GROUP BY ALL
