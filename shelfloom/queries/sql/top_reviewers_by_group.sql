SELECT group_name, row_number() OVER (PARTITION BY group_name ORDER BY count(*) DESC, customer_id) AS rank_in_group,
       customer_id, count(*) AS review_count
FROM reviews JOIN products ON asin = product_asin GROUP BY group_name, customer_id QUALIFY rank_in_group <= 10
