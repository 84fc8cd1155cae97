WITH {{with_parsed_dump}}
SELECT file_name, kind AS line_kind, count(*) AS line_count, count(*) FILTER (text = '') AS blank_lines,
       count(DISTINCT record_no) FILTER (record_no > 0) AS record_count
FROM lines GROUP BY ALL
