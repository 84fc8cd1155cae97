WITH {{with_usable_products}},
states AS (
    SELECT *, (title, group_name, salesrank) AS state
    FROM (SELECT * FROM products UNION ALL BY NAME SELECT * FROM usable)
),
versions AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY asin ORDER BY feed_seq NULLS FIRST)
)
SELECT asin, row_number() OVER in_order AS version_no, title, group_name, salesrank,
       feed_seq AS from_seq, lead(feed_seq) OVER in_order AS to_seq
FROM versions WINDOW in_order AS (PARTITION BY asin ORDER BY feed_seq NULLS FIRST)
