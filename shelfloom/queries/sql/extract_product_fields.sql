WITH {{with_parsed_dump}}
SELECT file_name, record_no, source_id, asin, title, group_name, salesrank FROM records
