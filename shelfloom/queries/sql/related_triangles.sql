WITH {{with_similarity_graph}},
closed AS (
    SELECT a.asin, count(*) AS triangles
    FROM arcs a JOIN arcs b ON b.asin = a.asin AND a.other < b.other
    JOIN arcs c ON c.asin = a.other AND c.other = b.other GROUP BY ALL
),
degrees AS (SELECT asin, count(other) AS degree FROM products LEFT JOIN arcs USING (asin) GROUP BY ALL)
SELECT asin, degree, coalesce(closed.triangles, 0) AS triangles,
       CASE WHEN degree >= 2 THEN 2 * coalesce(closed.triangles, 0) / (degree * (degree - 1)) END AS clustering
FROM degrees LEFT JOIN closed USING (asin)
