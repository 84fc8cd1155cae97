WITH {{with_valid_reviews}},
counts AS (
    SELECT date_trunc('week', crawled_at)::DATE AS week_start, group_name, customer_id, count(*) AS review_count
    FROM valid JOIN products ON asin = product_asin GROUP BY ALL
)
SELECT week_start, group_name,
       row_number() OVER (PARTITION BY week_start, group_name ORDER BY review_count DESC, customer_id) AS rank_in_group,
       customer_id, review_count
FROM counts QUALIFY rank_in_group <= 10
