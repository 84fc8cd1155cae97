WITH RECURSIVE baskets AS (SELECT DISTINCT product_asin AS asin, customer_id FROM reviews),
audiences AS (SELECT asin, list(customer_id) AS customers FROM baskets GROUP BY asin HAVING count(*) >= 10),
popular AS (SELECT * FROM baskets SEMI JOIN audiences USING (asin)),
pairs AS MATERIALIZED (
    SELECT a.asin AS lesser, b.asin FROM popular a JOIN popular b ON a.customer_id = b.customer_id AND a.asin < b.asin
    GROUP BY ALL HAVING count(*) >= 10
),
sets AS (
    SELECT [asin] AS asins, customers FROM audiences
    UNION ALL
    SELECT list_append(asins, asin), list_intersect(s.customers, a.customers) AS shared
    FROM sets s JOIN pairs ON asins[-1] = lesser JOIN audiences a USING (asin) WHERE len(shared) >= 10
),
rules AS (SELECT asins, unnest(asins) AS asin, len(customers) AS support FROM sets WHERE len(asins) > 1)
SELECT array_to_string(others.asins, ',') AS antecedent_asins, asin AS consequent_asin, len(r.asins)::INT AS set_size,
       support, support / len(others.customers) AS confidence,
       confidence / (len(a.customers) / (SELECT count(DISTINCT customer_id) FROM baskets)) AS lift
FROM rules r JOIN audiences a USING (asin) JOIN sets others ON others.asins = [x FOR x IN r.asins IF x <> r.asin]
