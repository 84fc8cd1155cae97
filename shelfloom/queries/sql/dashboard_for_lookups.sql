WITH sizes AS (
    SELECT p.asin,
           (SELECT least(count(*), 5) FROM reviews WHERE product_asin = p.asin) AS listed,
           (SELECT count(*) FROM ({{better_selling_similar}}) WHERE product_asin = p.asin) AS similar_rows,
           (SELECT count(DISTINCT review_date) FROM reviews WHERE product_asin = p.asin) AS trend_rows
    FROM products p
)
SELECT lookup_id, asin, listed AS high_rows, listed AS low_rows, similar_rows, trend_rows
FROM ({{resolve_product}}) LEFT JOIN sizes USING (asin)
