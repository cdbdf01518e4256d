WITH cells AS (
    SELECT month, asin, count(*) AS n, avg(rating) AS mean,
           n / sum(n) OVER (PARTITION BY month) AS share
    FROM dated_reviews WHERE rating BETWEEN 1 AND 5 GROUP BY month, asin
), months AS (
    SELECT month, count(*) AS n, avg(rating) AS mean
    FROM dated_reviews WHERE rating BETWEEN 1 AND 5 GROUP BY month
), effects AS (
    SELECT c.month, sum((c.share + p.share) / 2 * (c.mean - p.mean)) AS effect
    FROM cells c JOIN cells p ON p.asin = c.asin AND p.month + INTERVAL 1 MONTH = c.month
    GROUP BY c.month
)
SELECT c.month, c.n AS review_count, c.mean AS avg_rating, c.mean - p.mean AS rating_change,
       if(p.month IS NULL, NULL, coalesce(effect, 0)) AS rating_effect,
       rating_change - rating_effect AS mix_effect
FROM months c
LEFT JOIN months p ON p.month + INTERVAL 1 MONTH = c.month
LEFT JOIN effects e ON e.month = c.month
