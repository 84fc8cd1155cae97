WITH {{with_parsed_dump}}
SELECT file_name, record_no, generate_subscripts(similar_asins, 1) AS list_no,
       unnest(similar_asins) AS similar_asin, similar_products_count
FROM records
UNION ALL
SELECT file_name, record_no, 0, NULL, similar_products_count FROM records WHERE similar_asins IS NULL
