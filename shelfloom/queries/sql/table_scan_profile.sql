-- Each table gets one extra row of nulls, so that an empty table still lists its columns.
WITH cells AS (
    SELECT 'products' AS table_name, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM products t FULL JOIN (SELECT 1) ON false)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'reviews' AS table_name, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM reviews t FULL JOIN (SELECT 1) ON false)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'categories' AS table_name, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM categories t FULL JOIN (SELECT 1) ON false)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'category_hierarchy' AS table_name, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM category_hierarchy t FULL JOIN (SELECT 1) ON false)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'related_products' AS table_name, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM related_products t FULL JOIN (SELECT 1) ON false)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'product_category' AS table_name, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM product_category t FULL JOIN (SELECT 1) ON false)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT table_name, column_name, count(*) - 1 AS row_count, count(*) - 1 - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       max(length(cell)) FILTER (regexp_matches(column_name, 'asin|title|name|customer'))::INT AS max_length
FROM cells GROUP BY table_name, column_name
