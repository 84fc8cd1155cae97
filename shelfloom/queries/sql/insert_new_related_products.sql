WITH {{with_usable_products}},
stored_pairs(product1_asin, product2_asin) AS (
    SELECT DISTINCT least(product1_asin, product2_asin), greatest(product1_asin, product2_asin)
    FROM related_products
)
SELECT *, false AS is_new FROM stored_pairs
UNION ALL
SELECT *, true FROM (
    SELECT least(asin, listed), greatest(asin, listed)
    FROM (SELECT asin, unnest(similar_asins) AS listed FROM usable)
    WHERE listed <> asin AND listed IN (SELECT asin FROM products UNION SELECT asin FROM usable)
    EXCEPT SELECT * FROM stored_pairs
)
