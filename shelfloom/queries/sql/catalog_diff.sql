WITH {{with_loaded_dump}},
compared AS (
    SELECT asin, CASE WHEN o.asin IS NULL THEN 'added' WHEN n.asin IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
           concat_ws(',', CASE WHEN o.title IS DISTINCT FROM n.title THEN 'title' END,
                          CASE WHEN o.group_name IS DISTINCT FROM n.group_name THEN 'group_name' END,
                          CASE WHEN o.salesrank IS DISTINCT FROM n.salesrank THEN 'salesrank' END) AS differing,
           o.salesrank AS old_salesrank, n.salesrank AS new_salesrank
    FROM products o FULL JOIN loaded_products n USING (asin)
)
SELECT asin, change_kind, CASE WHEN change_kind = 'changed' THEN differing END AS changed_fields,
       old_salesrank, new_salesrank
FROM compared WHERE differing <> ''
