-- Common table expression: the product feed's rows that can be stored, once each.
usable AS (
    SELECT DISTINCT * FROM product_feed
    WHERE length(asin) BETWEEN 1 AND 20 AND title <> '' AND group_name IS NOT NULL
)
