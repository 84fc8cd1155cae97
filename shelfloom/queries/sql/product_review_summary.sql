WITH ends AS (SELECT unnest(list_distinct([product1_asin, product2_asin])) AS end_asin FROM related_products)
SELECT asin, count(review_id) AS review_count, count(DISTINCT customer_id) AS reviewer_count,
       count(*) FILTER (rating >= 3) AS positive_reviews, coalesce(sum(helpful), 0)::BIGINT AS helpful_sum,
       coalesce(sum(votes), 0)::BIGINT AS votes_sum,
       (200 * sum(rating) + count(rating)) // (2 * nullif(count(rating), 0)) / 100 AS avg_rating,
       min(review_date) AS first_review, max(review_date) AS last_review,
       (SELECT count(*) FROM product_category l WHERE l.product_asin = asin) AS category_count,
       (SELECT count(*) FROM ends WHERE end_asin = asin) AS neighbour_count
FROM products LEFT JOIN reviews ON product_asin = asin GROUP BY asin
