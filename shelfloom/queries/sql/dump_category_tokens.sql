WITH {{with_parsed_dump}}
SELECT file_name, record_no, row_number() OVER (PARTITION BY file_name, record_no ORDER BY place, depth) AS token_no,
       category_source_id, category_name, parent_source_id
FROM tokens
