WITH names AS (
    SELECT unnest(['has_image', 'helpful_vote', 'rating', 'text_length', 'verified']) AS name
), measured AS (
    SELECT MAP {'has_image': (i.insert_seq IS NOT NULL)::INT, 'helpful_vote': helpful_vote,
                'rating': rating, 'text_length': length(text),
                'verified': verified_purchase::INT} AS m
    FROM current_reviews LEFT JOIN current_images i USING (asin, user_id, parent_asin)
)
SELECT a.name AS measure_a, b.name AS measure_b,
       regr_count(m[a.name], m[b.name])::BIGINT AS review_count,
       nullif(corr(m[a.name], m[b.name]), 'nan') AS correlation
FROM names a JOIN names b ON a.name < b.name LEFT JOIN measured ON true
GROUP BY ALL
