WITH selected AS (SELECT asin AS product_asin FROM products WHERE asin = 'QBZJD1430O')
{{catalog_wide_report_rows}}
UNION ALL
SELECT 'helpful_reviews_high', review_rank, customer_id, helpful
FROM ({{helpful_reviews_high}}) JOIN selected USING (product_asin)
UNION ALL
SELECT 'helpful_reviews_low', review_rank, customer_id, helpful
FROM ({{helpful_reviews_low}}) JOIN selected USING (product_asin)
UNION ALL
SELECT 'better_selling_similar', similar_rank, asin, salesrank
FROM ({{better_selling_similar}}) JOIN selected USING (product_asin)
UNION ALL
SELECT 'daily_rating_trend', row_number() OVER (ORDER BY review_date), review_date::VARCHAR, avg_rating
FROM ({{daily_rating_trend}}) JOIN selected USING (product_asin)
