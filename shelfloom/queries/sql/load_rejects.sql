WITH {{with_loaded_dump}}
SELECT file_name, record_no, 0::BIGINT AS review_no, asin, fault FROM kept WHERE fault IS NOT NULL
UNION ALL
SELECT file_name, record_no, review_no, asin, r.fault
FROM checked_reviews r JOIN sound USING (file_name, record_no) WHERE r.fault IS NOT NULL
