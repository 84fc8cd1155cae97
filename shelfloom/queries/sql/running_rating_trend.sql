SELECT DISTINCT product_asin, review_date, count(*) OVER total AS total_count,
       (200 * sum(rating) OVER total + count(*) OVER total) // (2 * count(*) OVER total) / 100 AS total_avg,
       count(*) OVER recent AS recent_count,
       (200 * sum(rating) OVER recent + count(*) OVER recent) // (2 * count(*) OVER recent) / 100 AS recent_avg
FROM reviews
WINDOW total AS (PARTITION BY product_asin ORDER BY review_date),
       recent AS (PARTITION BY product_asin ORDER BY review_date RANGE INTERVAL 29 DAYS PRECEDING)
