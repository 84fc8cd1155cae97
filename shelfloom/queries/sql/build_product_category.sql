WITH {{with_loaded_dump}}
SELECT product_asin, category_id FROM loaded_links
