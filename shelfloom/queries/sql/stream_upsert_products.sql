WITH {{with_usable_products}},
versions AS (SELECT * FROM products UNION ALL BY NAME SELECT * FROM usable)
SELECT first(source_id) OVER (PARTITION BY asin ORDER BY feed_seq NULLS FIRST) AS source_id, asin, title,
       group_name, salesrank, total_reviews, downloaded_reviews, average_rating::DOUBLE AS average_rating,
       similar_products_count, categories_count, feed_seq AS last_feed_seq
FROM versions QUALIFY row_number() OVER (PARTITION BY asin ORDER BY feed_seq DESC NULLS LAST) = 1
