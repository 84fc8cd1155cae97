SELECT ['group_year', 'group', 'year', 'total'][grouping(group_name, review_year) + 1] AS grain,
       group_name, review_year, count(*) AS review_count, count(DISTINCT customer_id) AS reviewer_count,
       count(DISTINCT asin) AS product_count, (200 * sum(rating) + count(*)) // (2 * count(*)) / 100 AS avg_rating
FROM (SELECT *, year(review_date)::INT AS review_year FROM reviews) JOIN products ON asin = product_asin
GROUP BY CUBE (group_name, review_year) HAVING count(*) > 0
