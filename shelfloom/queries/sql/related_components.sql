WITH RECURSIVE {{with_similarity_graph}},
-- Only a product without a smaller neighbour can be the smallest of its component.
reached AS (
    SELECT asin, asin AS start FROM products WHERE asin NOT IN (SELECT asin FROM arcs WHERE other < asin)
    UNION
    SELECT other, start FROM reached JOIN arcs USING (asin) WHERE other > start
)
SELECT asin, min(start) AS component_asin, count(*) OVER (PARTITION BY min(start)) AS component_size
FROM reached GROUP BY asin
