WITH RECURSIVE climb AS (
    SELECT category_id AS ancestor_id, category_id AS descendant_id, [category_id] AS visited FROM categories
    UNION ALL
    SELECT parent_category_id, descendant_id, list_append(visited, parent_category_id)
    FROM climb JOIN category_hierarchy ON child_category_id = ancestor_id
    WHERE NOT list_contains(visited, parent_category_id)
)
SELECT ancestor_id, descendant_id, (len(visited) - 1)::INT AS distance
FROM climb WHERE ancestor_id IN (SELECT category_id FROM categories)
