WITH RECURSIVE tokens AS (
    SELECT category_id, '|' || translate(category_name, '|[', '  ') || '[' || category_source_id || ']' AS token
    FROM categories
),
paths AS (
    SELECT category_id, token AS path FROM tokens ANTI JOIN category_hierarchy ON child_category_id = category_id
    UNION ALL
    SELECT tokens.category_id, path || token
    FROM paths JOIN category_hierarchy ON parent_category_id = paths.category_id
    JOIN tokens ON tokens.category_id = child_category_id
),
deepest AS (
    SELECT product_asin AS asin, category_id FROM product_category
    EXCEPT
    SELECT product_asin, parent_category_id FROM product_category JOIN category_hierarchy ON child_category_id = category_id
),
neighbours AS (
    SELECT asin, string_agg(other, ' ' ORDER BY other) AS listed
    FROM (FROM related_products UNION SELECT product2_asin, product1_asin FROM related_products) arcs(asin, other)
    GROUP BY asin
),
lines(source_id, section, place, text) AS (
    SELECT source_id, 1, unnest(range(6)), unnest([
        'Id: ' || source_id, 'ASIN: ' || asin, 'title: ' || title, 'group: ' || group_name,
        'salesrank: ' || coalesce(salesrank, -1), concat_ws(' ', 'similar:', similar_products_count, listed)])
    FROM products LEFT JOIN neighbours USING (asin)
    UNION ALL
    SELECT source_id, 2, category_id, path FROM products JOIN deepest USING (asin) JOIN paths USING (category_id)
    UNION ALL
    SELECT source_id, 3, 0, concat('reviews: total: ', coalesce(total_reviews, 0), ' downloaded: ',
                                   coalesce(downloaded_reviews, 0), ' avg rating: ', average_rating)
    FROM products WHERE average_rating IS NOT NULL
    UNION ALL
    SELECT source_id, 4, review_id, concat(review_date, ' cutomer: ', customer_id, ' rating: ', rating,
                                           ' votes: ', votes, ' helpful: ', helpful)
    FROM products JOIN reviews ON product_asin = asin
)
SELECT source_id, row_number() OVER (PARTITION BY source_id ORDER BY section, place) AS line_no,
       translate(text, chr(13) || chr(10), '  ') AS line_text
FROM lines
