SELECT product_asin, row_number() OVER (
           PARTITION BY product_asin ORDER BY helpful DESC, rating DESC, votes DESC, review_date, customer_id
       ) AS review_rank, rating, helpful, votes, customer_id, review_date
FROM reviews QUALIFY review_rank <= 5
