WITH {{with_similarity_graph}}
SELECT own.asin AS product_asin,
       row_number() OVER (PARTITION BY own.asin ORDER BY better.salesrank, better.asin) AS similar_rank,
       better.asin, better.title, better.salesrank
FROM arcs JOIN products own ON own.asin = arcs.asin JOIN products better ON better.asin = arcs.other
WHERE better.salesrank > 0 AND better.salesrank < own.salesrank
