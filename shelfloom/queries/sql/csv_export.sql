SELECT source_id, array_to_string([
           CASE WHEN regexp_matches(field, '[",\r\n]') THEN '"' || replace(field, '"', '""') || '"'
                ELSE coalesce(field, '') END
           FOR field IN [source_id::VARCHAR, asin, title, group_name, salesrank::VARCHAR, average_rating::VARCHAR]
       ], ',') AS csv_record
FROM products
