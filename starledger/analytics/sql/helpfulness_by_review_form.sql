SELECT list_max([start FOR start IN [0, 100, 500, 2000] IF start <= length(text)]) AS min_length,
       i.insert_seq IS NOT NULL AS has_image, rating, count(*) AS review_count,
       avg((helpful_vote > 0)::INT) AS helpful_share, avg(helpful_vote) AS avg_votes,
       list_sort(list(helpful_vote))[(9 * count(*) + 9) // 10] AS p90_votes
FROM current_reviews LEFT JOIN current_images i USING (asin, user_id, parent_asin)
WHERE helpful_vote IS NOT NULL
GROUP BY 1, 2, 3
