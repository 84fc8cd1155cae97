WITH {{with_loaded_dump}},
ends AS (SELECT unnest([product1_asin, product2_asin]) AS product_asin FROM loaded_pairs)
SELECT asin, source_id, title,
       (SELECT count(*) FROM loaded_reviews WHERE product_asin = asin) AS review_count,
       (SELECT count(*) FROM loaded_links WHERE product_asin = asin) AS category_count,
       (SELECT count(*) FROM ends WHERE product_asin = asin) AS neighbour_count
FROM loaded_products
