-- Common table expression: every link between two different products, in both directions.
arcs AS (
    SELECT * FROM (
        SELECT product1_asin AS asin, product2_asin AS other FROM related_products
        UNION SELECT product2_asin, product1_asin FROM related_products
    ) WHERE asin <> other AND asin IN (SELECT asin FROM products) AND other IN (SELECT asin FROM products)
)
