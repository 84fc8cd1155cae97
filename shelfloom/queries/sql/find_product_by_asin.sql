SELECT lookup_id, asin, source_id, title FROM product_lookups JOIN products ON asin = product_asin WHERE asin <> ''
