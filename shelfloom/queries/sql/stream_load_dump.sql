WITH {{with_loaded_dump}}
SELECT file_name,
       (SELECT count(*) FROM records t WHERE t.file_name = f.file_name) AS records,
       (SELECT count(*) FROM sound t WHERE t.file_name = f.file_name) AS sound_records,
       (SELECT count(*) FROM loaded_products t WHERE t.file_name = f.file_name) AS products_added,
       (SELECT count(*) FROM loaded_reviews t WHERE t.file_name = f.file_name) AS reviews_added,
       (SELECT count(*) FROM loaded_categories t WHERE t.file_name = f.file_name) AS categories_added,
       (SELECT count(*) FROM loaded_links t WHERE t.file_name = f.file_name) AS links_added,
       (SELECT count(*) FROM loaded_pairs t WHERE t.file_name = f.file_name) AS pairs_added
FROM (SELECT DISTINCT file_name FROM dump_lines) f
