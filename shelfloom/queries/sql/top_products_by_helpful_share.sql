WITH shares AS (
    SELECT group_name, asin, sum(votes)::BIGINT AS votes_sum, sum(helpful)::BIGINT AS helpful_sum,
           (20000 * sum(helpful) + sum(votes)) // (2 * sum(votes)) / 10000 AS helpful_share
    FROM reviews JOIN products ON asin = product_asin WHERE rating >= 3 AND helpful BETWEEN 0 AND votes
    GROUP BY ALL HAVING votes_sum >= 50
)
SELECT group_name,
       row_number() OVER (PARTITION BY group_name ORDER BY helpful_share DESC, votes_sum DESC, asin) AS rank_in_group,
       asin, votes_sum, helpful_sum, helpful_share
FROM shares QUALIFY rank_in_group <= 10
