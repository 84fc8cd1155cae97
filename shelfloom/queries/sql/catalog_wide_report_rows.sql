SELECT 'top_sellers_by_group' AS report, row_number() OVER (ORDER BY group_name, rank_in_group) AS row_no,
       title AS subject, salesrank::DOUBLE AS measure
FROM ({{top_sellers_by_group}})
UNION ALL
SELECT 'top_products_by_helpfulness', row_number() OVER (), asin, avg_helpful
FROM ({{top_products_by_helpfulness}})
UNION ALL
SELECT 'top_categories_by_helpfulness', row_number() OVER (), category_name, avg_helpful
FROM ({{top_categories_by_helpfulness}})
UNION ALL
SELECT 'top_reviewers_by_group', row_number() OVER (ORDER BY group_name, rank_in_group), customer_id, review_count
FROM ({{top_reviewers_by_group}})
