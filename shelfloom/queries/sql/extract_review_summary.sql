WITH {{with_parsed_dump}}
SELECT file_name, record_no, total_reviews, downloaded_reviews, average_rating::DOUBLE AS average_rating, malformed
FROM records
