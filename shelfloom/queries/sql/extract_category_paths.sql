WITH {{with_parsed_dump}}
SELECT file_name, record_no, dense_rank() OVER (PARTITION BY file_name, record_no ORDER BY place) AS path_no,
       depth, category_source_id, category_name, parent_source_id,
       count(*) OVER (PARTITION BY file_name, record_no)::INT AS categories_count
FROM tokens WHERE kind = 'path'
