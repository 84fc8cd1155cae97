WITH RECURSIVE matches AS MATERIALIZED (
    SELECT unnest([product1_asin, product2_asin]) AS edition, unnest([product2_asin, product1_asin]) AS other
    FROM ({{products_sharing_reviews}})
    WHERE containment >= 0.5 AND product1_asin IN (SELECT asin FROM products) AND product2_asin IN (SELECT asin FROM products)
),
reached AS (
    SELECT asin AS own, asin AS edition FROM products
    UNION
    SELECT own, other FROM reached JOIN matches USING (edition)
),
works AS (
    SELECT own, first(asin ORDER BY CASE WHEN salesrank > 0 THEN salesrank END NULLS LAST, asin) AS work_asin,
           count(DISTINCT asin) AS edition_count
    FROM reached JOIN products ON asin = edition GROUP BY own
),
contents AS (
    SELECT DISTINCT own, customer_id, review_date, rating, votes, helpful FROM reached JOIN reviews ON product_asin = edition
)
SELECT own AS asin, work_asin, edition_count, count(rating) AS work_reviews,
       (200 * sum(rating) + count(rating)) // (2 * count(rating)) / 100 AS work_rating
FROM works LEFT JOIN contents USING (own) GROUP BY ALL
