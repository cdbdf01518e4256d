SELECT 'total' AS section, 'all' AS item, count(*) AS review_count, avg(rating) AS avg_rating
FROM current_reviews
UNION ALL
SELECT 'rating', rating::VARCHAR, count(*), avg(rating) FROM current_reviews GROUP BY 2
UNION ALL
SELECT 'verified', verified_purchase::VARCHAR, count(*), avg(rating) FROM current_reviews GROUP BY 2
UNION ALL
(SELECT 'product', asin, count(*), avg(rating) FROM current_reviews
 GROUP BY 2 HAVING count(*) >= 5 ORDER BY 3 DESC, 2 LIMIT 100)
UNION ALL
(SELECT 'user', user_id, count(*), avg(rating) FROM current_reviews
 GROUP BY 2 HAVING count(*) >= 3 ORDER BY 3 DESC, 2 LIMIT 1000)
UNION ALL
(SELECT 'month', strftime(month, '%Y-%m'), count(*), avg(rating) FROM dated_reviews
 GROUP BY 2 ORDER BY 2 LIMIT 1000)
