WITH {{with_loaded_dump}}
SELECT category_source_id, categories.category_id AS old_category_id,
       loaded_categories.category_id AS new_category_id
FROM categories FULL JOIN loaded_categories USING (category_source_id)
