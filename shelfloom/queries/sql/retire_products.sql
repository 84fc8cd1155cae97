WITH {{with_parsed_dump}},
retired AS (
    SELECT asin FROM records SEMI JOIN products USING (asin) GROUP BY asin HAVING count(nullif(title, '')) = 0
),
ends AS (
    SELECT 'review' AS kind, product_asin AS one, product_asin AS other FROM reviews
    UNION ALL SELECT 'link', product_asin, product_asin FROM product_category
    UNION ALL SELECT 'pair', * FROM related_products
),
named AS (
    SELECT kind, unnest(list_distinct([one, other])) AS asin, one IN (FROM retired) OR other IN (FROM retired) AS removed
    FROM ends
)
SELECT asin, asin IN (FROM retired) AS is_retired,
       count(*) FILTER (kind = 'review' AND NOT removed) AS reviews_left,
       count(*) FILTER (kind = 'link' AND NOT removed) AS links_left,
       count(*) FILTER (kind = 'pair' AND NOT removed) AS pairs_left, count(*) FILTER (removed) AS rows_removed
FROM (SELECT DISTINCT asin FROM products) LEFT JOIN named USING (asin) GROUP BY asin
