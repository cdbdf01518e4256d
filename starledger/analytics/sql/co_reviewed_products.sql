WITH visits AS (
    SELECT user_id, parent_asin, count(*) OVER (PARTITION BY parent_asin) AS audience
    FROM reviews
    WHERE user_id <> '' AND parent_asin <> ''
    GROUP BY user_id, parent_asin
)
SELECT a.parent_asin,
       (row_number() OVER (PARTITION BY a.parent_asin ORDER BY count(*) DESC, b.parent_asin))::INT
           AS rank,
       b.parent_asin AS other_parent_asin, count(*) AS shared_users,
       count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.parent_asin <> b.parent_asin
GROUP BY a.parent_asin, a.audience, b.parent_asin, b.audience HAVING count(*) >= 3
QUALIFY rank <= 10
