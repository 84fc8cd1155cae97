SELECT DISTINCT *, false AS is_new FROM product_category
UNION ALL
SELECT *, true FROM (
    SELECT product_asin, category_id FROM category_feed JOIN categories USING (category_source_id)
    WHERE product_asin IN (SELECT asin FROM products)
    EXCEPT SELECT * FROM product_category
)
