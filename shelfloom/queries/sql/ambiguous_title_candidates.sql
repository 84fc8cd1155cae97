SELECT asin, title FROM products WHERE contains(lower(title), 'the') QUALIFY count(*) OVER () > 1
