-- Common table expressions: the dump's lines, tokens, review lines and records.
stripped AS (
    SELECT file_name, line_no,
           regexp_replace(line_text, '^[\t-\r\x1c-\x20\x85\pZ]+|[\t-\r\x1c-\x20\x85\pZ]+$', '', 'g') AS text
    FROM dump_lines
),
framed AS (
    SELECT *, regexp_replace(text, '[\t-\r\x1c-\x20\x85\pZ]', ' ', 'g') AS spaced,
           count(*) FILTER (lower(text) LIKE 'id:%') OVER (PARTITION BY file_name ORDER BY line_no) AS record_no,
           row_number() OVER (ORDER BY file_name, line_no) AS place
    FROM stripped
),
matched AS (
    SELECT *, regexp_replace(text, '^[^:]*:[\t-\r\x1c-\x20\x85\pZ]*', '') AS rest,
           regexp_split_to_array(spaced, ' +') AS words,
           regexp_extract(spaced, '(?i)^(\d{4}-\d{1,2}-\d{1,2}) +cutomer:? *([^ ]+) +rating: *(\d+) +votes: *(\d+) +helpful: *(\d+)',
                          ['day', 'customer', 'rating', 'votes', 'helpful']) AS review,
           regexp_extract(spaced, '(?i)reviews: +total: +(\d+) +downloaded: +(\d+) +avg rating: +([0-9.]+)',
                          ['total', 'downloaded', 'mean']) AS summary
    FROM framed
),
lines AS (
    SELECT *, CASE
        WHEN record_no = 0 THEN 'preamble'
        WHEN regexp_matches(text, '(?i)^(id|asin|title|group|salesrank|similar):') THEN lower(split_part(text, ':', 1))
        WHEN contains(text, '|') THEN 'path'
        WHEN lower(text) LIKE 'reviews: total:%' THEN 'summary'
        WHEN review.day <> '' THEN 'review'
        ELSE 'other' END AS kind
    FROM matched
),
token_texts AS (
    SELECT file_name, record_no, place, kind, unnest(found) AS token, generate_subscripts(found, 1) AS depth
    FROM (SELECT *, regexp_extract_all(text, '\|[^|\[]+\[\d{1,18}\]') AS found FROM lines)
),
tokens AS (
    SELECT *, lag(category_source_id) OVER (PARTITION BY place ORDER BY depth) AS parent_source_id
    FROM (
        SELECT file_name, record_no, place, kind, depth::INT AS depth,
               regexp_extract(token, '\[(\d+)\]$', 1)::BIGINT AS category_source_id,
               regexp_replace(split_part(token, '[', 1), '^\|[\t-\r\x1c-\x20\x85\pZ]*|[\t-\r\x1c-\x20\x85\pZ]+$', '', 'g') AS category_name
        FROM token_texts
    )
),
review_lines AS (
    SELECT file_name, record_no, place,
           row_number() OVER (PARTITION BY file_name, record_no ORDER BY place) AS review_no,
           CASE WHEN review.day NOT LIKE '0000%' THEN TRY_CAST(review.day AS DATE) END AS review_date,
           review.customer AS customer_id, TRY_CAST(review.rating AS INT) AS rating,
           TRY_CAST(review.votes AS INT) AS votes, TRY_CAST(review.helpful AS INT) AS helpful
    FROM lines WHERE kind = 'review'
),
record_fields AS (
    SELECT file_name, record_no, min(place) AS place,
           any_value(rest) FILTER (kind = 'id') AS id_text,
           arg_max(rest, place) FILTER (kind = 'asin') AS asin,
           arg_max(rest, place) FILTER (kind = 'title') AS title,
           arg_max(rest, place) FILTER (kind = 'group') AS group_name,
           coalesce(arg_max(rest, place) FILTER (kind = 'salesrank'), '') AS rank_text,
           arg_max(words[2], place) FILTER (kind = 'similar' AND regexp_full_match(words[2], '\d+')) AS similar_text,
           arg_max(words[3:], place) FILTER (kind = 'similar' AND len(words) > 2) AS similar_asins,
           arg_max(summary, place) FILTER (kind = 'summary' AND summary.total <> '') AS figures,
           sum(len(regexp_extract_all(text, '\|[^|\[]+\[\d{1,18}\]'))) FILTER (kind = 'path') AS nodes
    FROM lines WHERE record_no > 0 GROUP BY file_name, record_no
),
records AS (
    SELECT *, CASE WHEN regexp_full_match(id_text, '[+-]?\d+') THEN TRY_CAST(id_text AS BIGINT) END AS source_id,
           CASE WHEN regexp_full_match(rank_text, '\d+') THEN TRY_CAST(rank_text AS INT) END AS salesrank,
           TRY_CAST(coalesce(figures.total, '0') AS INT) AS total_reviews,
           TRY_CAST(coalesce(figures.downloaded, '0') AS INT) AS downloaded_reviews,
           CASE WHEN TRY_CAST(figures.mean AS DECIMAL(18, 2)) < 10 AND figures.mean <> '.'
                THEN TRY_CAST(figures.mean AS DECIMAL(18, 2)) END AS average_rating,
           TRY_CAST(coalesce(similar_text, '0') AS INT) AS similar_products_count,
           coalesce(nodes, 0)::INT AS categories_count,
           figures IS NOT NULL
               AND (total_reviews IS NULL OR downloaded_reviews IS NULL OR average_rating IS NULL) AS malformed
    FROM record_fields
)
