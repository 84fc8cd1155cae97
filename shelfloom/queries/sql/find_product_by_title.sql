SELECT lookup_id, asin, title
FROM product_lookups JOIN products ON lower(title) LIKE lower('%' || product_title || '%') ESCAPE '\'
WHERE product_title <> ''
