SELECT group_name, row_number() OVER (PARTITION BY group_name ORDER BY salesrank, asin) AS rank_in_group,
       title, salesrank
FROM products WHERE salesrank > 0 QUALIFY rank_in_group <= 10
