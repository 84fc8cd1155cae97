WITH in_categories AS (SELECT product_asin, list(category_id) AS items FROM product_category GROUP BY ALL),
audiences AS (SELECT product_asin, list(DISTINCT customer_id) AS items FROM reviews GROUP BY ALL)
SELECT product1_asin, product2_asin,
       coalesce(len(list_intersect(c1.items, c2.items)), 0) AS shared_categories,
       coalesce(len(list_intersect(a1.items, a2.items)), 0) AS shared_reviewers,
       shared_categories / nullif(list_unique(list_concat(c1.items, c2.items)), 0) AS category_jaccard,
       shared_reviewers / nullif(list_unique(list_concat(a1.items, a2.items)), 0) AS reviewer_jaccard
FROM related_products
LEFT JOIN in_categories c1 ON c1.product_asin = product1_asin
LEFT JOIN in_categories c2 ON c2.product_asin = product2_asin
LEFT JOIN audiences a1 ON a1.product_asin = product1_asin
LEFT JOIN audiences a2 ON a2.product_asin = product2_asin
