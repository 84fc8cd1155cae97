WITH {{with_loaded_dump}},
found AS (
    SELECT unnest(faults) AS fault FROM kept
    UNION ALL SELECT unnest(r.faults) FROM checked_reviews r JOIN kept USING (file_name, record_no)
),
kinds AS (
    SELECT unnest(['bad_id', 'reused_id', 'long_asin', 'no_group', 'bad_number',
                   'bad_date', 'bad_rating', 'long_customer', 'bad_votes']) AS fault
)
SELECT fault, (SELECT count(*) FROM found WHERE found.fault = kinds.fault) AS violations,
       (SELECT count(fault) = 0 FROM found) AS replaced,
       CASE WHEN (SELECT count(fault) = 0 FROM found) THEN (SELECT count(*) FROM loaded_products)
            ELSE (SELECT count(*) FROM products) END AS published_products
FROM kinds
