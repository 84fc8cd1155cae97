WITH days AS (SELECT product_asin, review_date, count(*) AS n, sum(rating) AS total FROM reviews GROUP BY ALL)
SELECT d.product_asin, d.review_date, d.n AS day_count, coalesce(sum(p.n), 0)::BIGINT AS prior_count,
       (200 * d.total + d.n) // (2 * d.n) / 100 AS day_avg,
       (200 * sum(p.total) + sum(p.n)) // (2 * sum(p.n)) / 100 AS prior_avg
FROM days d LEFT JOIN days p
  ON p.product_asin = d.product_asin AND p.review_date BETWEEN d.review_date - 30 AND d.review_date - 1
WHERE d.n >= 5 GROUP BY d.product_asin, d.review_date, d.n, d.total HAVING 3 * d.n >= prior_count
