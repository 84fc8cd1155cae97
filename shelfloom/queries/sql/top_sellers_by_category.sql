SELECT category_id, category_name,
       row_number() OVER (PARTITION BY category_id ORDER BY salesrank, asin) AS rank_in_category,
       asin, title, salesrank
FROM categories JOIN product_category USING (category_id) JOIN products ON asin = product_asin
WHERE salesrank > 0 QUALIFY rank_in_category <= 10
