WITH marked AS (
    SELECT *, month = min(month) OVER (PARTITION BY user_id) AS user_is_new,
           month = min(month) OVER (PARTITION BY asin) AS product_is_new
    FROM dated_reviews
), months AS (
    SELECT month, count(*) AS n, count(DISTINCT user_id) FILTER (user_is_new) AS new_users,
           count(DISTINCT asin) FILTER (product_is_new) AS new_products
    FROM marked
    GROUP BY month
)
SELECT m.month, m.n AS review_count, (sum(m.n) OVER (ORDER BY m.month))::BIGINT AS cumulative_count,
       m.n / last_month.n AS month_ratio, m.n / last_year.n AS year_ratio,
       m.new_users, m.new_products
FROM months m
LEFT JOIN months last_month ON last_month.month = m.month - INTERVAL 1 MONTH
LEFT JOIN months last_year ON last_year.month = m.month - INTERVAL 1 YEAR
