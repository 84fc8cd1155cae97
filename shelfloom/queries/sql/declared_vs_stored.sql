WITH stored AS (
    SELECT product_asin AS asin, count(*) AS n, (200 * sum(rating) + count(*)) // (2 * count(*)) AS hundredths
    FROM reviews GROUP BY product_asin
)
SELECT asin, downloaded_reviews, coalesce(n, 0) AS stored_reviews, p.average_rating::DOUBLE AS average_rating,
       hundredths / 100 AS stored_rating, downloaded_reviews IS DISTINCT FROM coalesce(n, 0) AS count_differs,
       n IS NOT NULL AND (p.average_rating IS NULL OR abs(p.average_rating * 100 - hundredths::INT) > 50) AS rating_differs
FROM products p LEFT JOIN stored USING (asin) WHERE count_differs OR rating_differs
