WITH RECURSIVE {{with_similarity_graph}},
voters AS (SELECT * FROM arcs UNION ALL SELECT asin, asin FROM products),
labelled AS (
    SELECT 0 AS step, asin, asin AS label FROM products
    UNION ALL
    SELECT step + 1, other, first(label ORDER BY votes DESC, label)
    FROM (SELECT step, other, label, count(*) AS votes FROM labelled JOIN voters USING (asin) GROUP BY ALL)
    WHERE step < 10 GROUP BY step, other
)
SELECT asin, label AS community_label, count(*) OVER (PARTITION BY label) AS community_size
FROM labelled WHERE step = 10
