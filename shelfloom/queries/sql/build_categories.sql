WITH {{with_loaded_dump}}
SELECT category_id, category_source_id, category_name FROM loaded_categories
