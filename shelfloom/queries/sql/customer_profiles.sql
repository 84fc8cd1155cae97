WITH gaps AS (
    SELECT *, nullif(review_date - lag(review_date) OVER (PARTITION BY customer_id ORDER BY review_date), 0) AS gap
    FROM reviews
),
main AS (
    SELECT customer_id, group_name FROM reviews JOIN products ON asin = product_asin GROUP BY customer_id, group_name
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, group_name) = 1
)
SELECT customer_id, count(*) AS review_count, count(DISTINCT product_asin) AS product_count,
       (200 * sum(rating) + count(*)) // (2 * count(*)) / 100 AS avg_rating, sum(helpful)::BIGINT AS helpful_sum,
       min(review_date) AS first_review, max(review_date) AS last_review, max(gap)::INT AS longest_gap_days,
       any_value(group_name) AS main_group
FROM gaps LEFT JOIN main USING (customer_id) GROUP BY customer_id
