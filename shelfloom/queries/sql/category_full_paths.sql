WITH paths AS (
    SELECT descendant_id AS category_id, arg_max(ancestor_id, distance) AS root_category_id, count(*)::INT AS depth,
           string_agg(category_name, '|' ORDER BY distance DESC) AS full_path
    FROM ({{category_closure}}) JOIN categories ON categories.category_id = ancestor_id GROUP BY descendant_id
),
rooted AS (SELECT * FROM paths ANTI JOIN category_hierarchy ON child_category_id = root_category_id)
SELECT category_id, root_category_id, depth, full_path,
       category_id NOT IN (SELECT parent_category_id FROM category_hierarchy) AS is_leaf
FROM categories LEFT JOIN rooted USING (category_id)
