SELECT year(day)::INT AS year, rating, count(*) AS review_count, count(i.insert_seq) AS with_image,
       count(*) FILTER (attachment_type = 'VIDEO') AS with_video
FROM dated_reviews LEFT JOIN current_images i USING (asin, user_id, parent_asin)
GROUP BY ALL
