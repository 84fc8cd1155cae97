WITH {{with_loaded_dump}}, {{with_usable_products}},
loadable AS (SELECT asin, similar_asins FROM sound UNION ALL SELECT asin, similar_asins FROM usable),
mentions AS (
    SELECT unnest(similar_asins) AS named, asin AS lister FROM loadable
    UNION ALL BY NAME SELECT product_asin AS named, feed_seq FROM review_feed
    UNION ALL BY NAME SELECT product_asin AS named, category_source_id FROM category_feed
)
SELECT named AS asin, count(DISTINCT lister) AS listed_by, count(DISTINCT feed_seq) AS feed_reviews,
       count(DISTINCT category_source_id) AS feed_categories,
       coalesce(named IN (SELECT asin FROM records UNION SELECT asin FROM product_feed), false) AS was_crawled
FROM mentions
WHERE length(named) BETWEEN 1 AND 20 AND named NOT IN (SELECT asin FROM products UNION SELECT asin FROM loadable)
GROUP BY named
