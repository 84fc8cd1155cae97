SELECT asin, title, (200 * sum(helpful) + count(*)) // (2 * count(*)) / 100 AS avg_helpful,
       count(*) AS positive_reviews
FROM reviews JOIN products ON asin = product_asin WHERE rating >= 3
GROUP BY ALL ORDER BY avg_helpful DESC, asin LIMIT 10
