WITH RECURSIVE {{with_similarity_graph}},
reached(asin, hops, top_seller_asin) USING KEY (asin) AS (
    (SELECT asin, 0, asin FROM products WHERE salesrank > 0
     QUALIFY row_number() OVER (PARTITION BY group_name ORDER BY salesrank, asin) <= 10)
    UNION ALL
    SELECT other, min(hops) + 1, min(top_seller_asin) FROM reached JOIN arcs USING (asin)
    WHERE other NOT IN (SELECT asin FROM recurring.reached) GROUP BY other
)
SELECT asin, hops, top_seller_asin FROM products LEFT JOIN reached USING (asin)
