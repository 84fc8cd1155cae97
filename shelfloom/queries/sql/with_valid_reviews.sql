-- Common table expression: the review feed's rows that can be stored, once each.
valid AS (
    SELECT DISTINCT * FROM review_feed
    WHERE rating BETWEEN 1 AND 5 AND length(customer_id) <= 20 AND review_date IS NOT NULL
      AND votes IS NOT NULL AND helpful IS NOT NULL AND product_asin IN (SELECT asin FROM products)
)
