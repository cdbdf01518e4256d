WITH products AS (
    SELECT asin,
           count(*) FILTER (verified_purchase) AS v,
           sum(rating) FILTER (verified_purchase) AS v_sum,
           count(*) - v AS u, sum(rating) - v_sum AS u_sum
    FROM current_reviews
    GROUP BY asin
)
SELECT asin, v AS verified_count, u AS unverified_count,
       v_sum / v AS verified_avg, u_sum / u AS unverified_avg,
       CASE WHEN u_sum * v >= (v_sum + v) * u THEN 'inflated'
            WHEN u_sum * v <= (v_sum - v) * u THEN 'deflated'
            ELSE 'similar' END AS verdict
FROM products
WHERE v >= 3 AND u >= 3
