WITH {{with_parsed_dump}}
SELECT * EXCLUDE (place) FROM review_lines
