WITH RECURSIVE successors AS (SELECT * FROM ({{better_selling_similar}}) WHERE similar_rank = 1),
chain AS (
    SELECT asin, asin AS end_asin, salesrank AS end_salesrank, 0 AS hops FROM products WHERE salesrank > 0
    UNION ALL
    SELECT chain.asin, s.asin, s.salesrank, hops + 1 FROM chain JOIN successors s ON s.product_asin = end_asin
)
SELECT * FROM chain QUALIFY hops = max(hops) OVER (PARTITION BY asin)
