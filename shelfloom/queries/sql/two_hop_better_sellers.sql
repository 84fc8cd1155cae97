WITH arcs(asin, other) AS (
    SELECT product1_asin, product2_asin FROM related_products
    UNION SELECT product2_asin, product1_asin FROM related_products
),
near AS (
    SELECT asin, other, min(hops) AS hops FROM (
        SELECT *, 1 AS hops FROM arcs
        UNION ALL SELECT a.asin, b.other, 2 FROM arcs a JOIN arcs b ON b.asin = a.other
    ) GROUP BY ALL
)
SELECT own.asin AS product_asin,
       row_number() OVER (PARTITION BY own.asin ORDER BY better.salesrank, better.asin) AS similar_rank,
       better.asin, better.salesrank, hops
FROM near JOIN products own ON own.asin = near.asin JOIN products better ON better.asin = near.other
WHERE better.salesrank > 0 AND better.salesrank < own.salesrank QUALIFY similar_rank <= 5
