WITH {{with_usable_products}},
crawls AS (
    SELECT asin, crawled_at::DATE AS from_date, salesrank AS from_rank FROM usable WHERE salesrank > 0
    QUALIFY row_number() OVER (PARTITION BY asin, from_date ORDER BY crawled_at DESC, feed_seq DESC) = 1
),
moves AS (
    SELECT asin, from_date, lead(from_date) OVER days AS to_date, from_rank, lead(from_rank) OVER days AS to_rank
    FROM crawls WINDOW days AS (PARTITION BY asin ORDER BY from_date) QUALIFY to_date IS NOT NULL
),
written AS (
    SELECT DISTINCT * FROM review_feed
    WHERE rating BETWEEN 1 AND 5 AND length(customer_id) <= 20 AND votes IS NOT NULL AND helpful IS NOT NULL
)
SELECT moves.*, count(rating) AS review_count,
       (200 * sum(rating) + count(rating)) // (2 * count(rating)) / 100 AS avg_rating
FROM moves LEFT JOIN written ON product_asin = asin AND review_date >= from_date AND review_date < to_date
GROUP BY ALL
