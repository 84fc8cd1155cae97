WITH {{with_loaded_dump}},
products AS (SELECT * EXCLUDE (file_name) FROM loaded_products),
reviews AS (SELECT * EXCLUDE (file_name) FROM loaded_reviews),
categories AS (SELECT category_id, category_source_id, category_name FROM loaded_categories),
category_hierarchy AS (SELECT * FROM loaded_hierarchy),
product_category AS (SELECT product_asin, category_id FROM loaded_links)
{{catalog_wide_report_rows}}
