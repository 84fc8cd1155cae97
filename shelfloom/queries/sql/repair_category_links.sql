WITH RECURSIVE climb AS (
    SELECT DISTINCT category_id AS stored_id, category_id, [category_id] AS visited FROM product_category
    UNION ALL
    SELECT stored_id, parent_category_id, list_append(visited, parent_category_id)
    FROM climb JOIN category_hierarchy ON child_category_id = category_id
    WHERE NOT list_contains(visited, parent_category_id)
)
SELECT product_asin, climb.category_id, min(len(visited) - 1)::INT AS distance
FROM product_category stored JOIN climb ON stored.category_id = stored_id GROUP BY ALL
