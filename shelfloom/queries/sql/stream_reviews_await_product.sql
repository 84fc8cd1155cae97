WITH {{with_usable_products}},
waits AS (
    SELECT DISTINCT feed_seq, product_asin,
           (SELECT epoch_us(min(u.crawled_at)) FROM usable u WHERE asin = product_asin) - epoch_us(crawled_at) AS micros
    FROM review_feed ANTI JOIN products ON asin = product_asin WHERE product_asin IS NOT NULL
)
SELECT feed_seq, product_asin, CASE WHEN micros <= 604800000000 THEN 'released' ELSE 'orphaned' END AS outcome,
       CASE WHEN micros <= 604800000000 THEN greatest(micros, 0) // 1000000 END AS wait_seconds
FROM waits
