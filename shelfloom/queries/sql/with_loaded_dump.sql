-- Common table expressions: the faults of a dump and the tables that loading it gives.
{{with_parsed_dump}},
claiming AS (
    SELECT *, EXISTS (
        SELECT 1 FROM records earlier
        WHERE earlier.source_id = r.source_id AND earlier.place < r.place
          AND earlier.asin <> r.asin AND earlier.asin <> '' AND earlier.title <> ''
    ) AS reused
    FROM records r WHERE asin <> '' AND title <> ''
),
kept AS (
    SELECT *, [
        CASE WHEN source_id IS NULL THEN 'bad_id' END,
        CASE WHEN reused THEN 'reused_id' END,
        CASE WHEN length(asin) > 20 THEN 'long_asin' END,
        CASE WHEN group_name IS NULL THEN 'no_group' END,
        CASE WHEN malformed OR similar_products_count IS NULL
                  OR (salesrank IS NULL AND regexp_full_match(rank_text, '\d+')) THEN 'bad_number' END
    ] AS faults, coalesce(faults[1], faults[2], faults[3], faults[4], faults[5]) AS fault
    FROM claiming
),
sound AS (SELECT * FROM kept WHERE fault IS NULL),
checked_reviews AS (
    SELECT *, [
        CASE WHEN review_date IS NULL THEN 'bad_date' END,
        CASE WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'bad_rating' END,
        CASE WHEN length(customer_id) > 20 THEN 'long_customer' END,
        CASE WHEN votes IS NULL OR helpful IS NULL THEN 'bad_votes' END
    ] AS faults, coalesce(faults[1], faults[2], faults[3], faults[4]) AS fault
    FROM review_lines
),
loaded_products AS (
    SELECT first(source_id) OVER (PARTITION BY asin ORDER BY place) AS source_id, asin, title, group_name,
           salesrank, total_reviews, downloaded_reviews, average_rating::DOUBLE AS average_rating,
           similar_products_count, categories_count, min(file_name) OVER (PARTITION BY asin) AS file_name
    FROM sound QUALIFY place = max(place) OVER (PARTITION BY asin)
),
loaded_reviews AS (
    SELECT row_number() OVER (ORDER BY r.place) AS review_id, asin AS product_asin, customer_id,
           rating::SMALLINT AS rating, review_date, votes, helpful, file_name
    FROM checked_reviews r JOIN sound USING (file_name, record_no) WHERE r.fault IS NULL
),
loaded_categories AS (
    SELECT row_number() OVER (ORDER BY place, depth) AS category_id, *
    FROM (SELECT * FROM tokens QUALIFY row_number() OVER (PARTITION BY category_source_id ORDER BY place, depth) = 1)
    WHERE category_name <> ''
),
loaded_hierarchy AS (
    SELECT parent.category_id AS parent_category_id, child.category_id AS child_category_id
    FROM loaded_categories child JOIN loaded_categories parent ON parent.category_source_id = child.parent_source_id
    WHERE parent.category_source_id NOT IN (0, child.category_source_id)
),
loaded_links AS (
    SELECT asin AS product_asin, category_id, min(t.file_name) AS file_name
    FROM tokens t JOIN sound USING (file_name, record_no) JOIN loaded_categories USING (category_source_id)
    WHERE t.kind = 'path' GROUP BY ALL
),
loaded_pairs AS (
    SELECT least(m.asin, p.asin) AS product1_asin, greatest(m.asin, p.asin) AS product2_asin,
           min(greatest(m.file_name, p.file_name)) AS file_name
    FROM (SELECT file_name, asin, unnest(similar_asins) AS listed FROM sound) m
    JOIN loaded_products p ON p.asin = m.listed AND p.asin <> m.asin GROUP BY ALL
)
