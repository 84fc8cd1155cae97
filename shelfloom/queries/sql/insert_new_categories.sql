WITH firsts AS (
    SELECT * FROM category_feed ANTI JOIN categories USING (category_source_id)
    QUALIFY row_number() OVER (PARTITION BY category_source_id ORDER BY feed_seq) = 1
),
added AS (
    SELECT (SELECT coalesce(max(category_id), 0) FROM categories) + row_number() OVER (ORDER BY feed_seq) AS category_id, *
    FROM firsts WHERE category_name <> ''
),
merged AS (SELECT * FROM categories UNION ALL BY NAME SELECT * FROM added)
SELECT categories.*, parent_category_id, false AS is_new
FROM categories LEFT JOIN category_hierarchy ON child_category_id = category_id
UNION ALL
SELECT a.category_id, a.category_source_id, a.category_name, parent.category_id, true
FROM added a LEFT JOIN merged parent
  ON parent.category_source_id = nullif(nullif(a.parent_source_id, 0), a.category_source_id)
