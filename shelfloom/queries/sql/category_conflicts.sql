WITH {{with_parsed_dump}},
compared AS (
    SELECT *, first(category_name) OVER sighted AS first_name, first(parent_source_id) OVER sighted AS first_parent
    FROM tokens WINDOW sighted AS (PARTITION BY category_source_id ORDER BY place, depth)
)
SELECT category_source_id, count(*) AS sightings, count(DISTINCT category_name) AS name_count,
       count(DISTINCT coalesce(parent_source_id, -1)) AS parent_count,
       first_name, first_parent AS first_parent_source_id,
       count(*) FILTER (category_name <> first_name OR parent_source_id IS DISTINCT FROM first_parent) AS overruled
FROM compared GROUP BY ALL HAVING name_count > 1 OR parent_count > 1
