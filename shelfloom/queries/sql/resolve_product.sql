WITH requests AS (
    SELECT lookup_id, list_count([nullif(product_asin, ''), product_id::VARCHAR, nullif(product_title, '')]) AS given
    FROM product_lookups
),
matches AS (
    SELECT lookup_id, asin FROM ({{find_product_by_asin}})
    UNION ALL SELECT lookup_id, asin FROM ({{find_product_by_id}})
    UNION ALL SELECT lookup_id, asin FROM ({{find_product_by_title}})
)
SELECT lookup_id,
       CASE WHEN given = 0 THEN 'no_selector' WHEN given > 1 THEN 'too_many_selectors'
            WHEN count(m.asin) = 0 THEN 'not_found' WHEN count(m.asin) = 1 THEN 'found' ELSE 'ambiguous' END AS outcome,
       CASE WHEN given = 1 THEN count(m.asin) END AS match_count,
       CASE WHEN given = 1 AND count(m.asin) = 1 THEN min(m.asin) END AS asin
FROM requests LEFT JOIN matches m USING (lookup_id) GROUP BY lookup_id, given
