WITH active AS (SELECT customer_id, date_trunc('month', review_date)::DATE AS month FROM reviews),
customers AS (SELECT customer_id, min(month) AS cohort_month, max(month) AS last_month FROM active GROUP BY ALL),
months AS (
    SELECT cohort_month, month, count(DISTINCT customer_id) AS active_customers, count(*) AS review_count
    FROM active JOIN customers USING (customer_id) GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, count(*) AS cohort_size,
       active_customers, count(*) FILTER (last_month >= month) AS remaining_customers, review_count,
       active_customers / count(*) AS retention
FROM months JOIN customers USING (cohort_month) GROUP BY cohort_month, month, active_customers, review_count
