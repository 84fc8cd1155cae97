WITH {{with_loaded_dump}}
SELECT * EXCLUDE (file_name) FROM loaded_products
