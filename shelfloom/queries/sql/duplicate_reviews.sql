SELECT review_id, product_asin, min(review_id) OVER alike AS original_review_id, count(*) OVER alike AS copies
FROM reviews WINDOW alike AS (PARTITION BY product_asin, customer_id, rating, review_date, votes, helpful)
QUALIFY review_id > original_review_id
