SELECT * EXCLUDE (last_feed_seq) FROM ({{stream_upsert_products}})
