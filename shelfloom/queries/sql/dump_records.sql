WITH {{with_parsed_dump}}
SELECT file_name, record_no, any_value(rest) FILTER (kind = 'id') AS id_text, count(*) AS line_count,
       string_agg(text, chr(10) ORDER BY line_no) AS record_text
FROM lines WHERE record_no > 0 AND text <> '' GROUP BY ALL
