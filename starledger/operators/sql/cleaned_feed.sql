-- Every feed record, cleaned, and whether it is `valid`.
WITH fields AS (
    SELECT *,
           coalesce(len(images) > 0, false) AS has_image,
           try_cast(if(regexp_full_match(helpful_vote, '-?[0-9]+'), helpful_vote, NULL) AS BIGINT)
               AS votes,
           make_timestamp(if(timestamp >= 0 AND timestamp < epoch_ms(TIMESTAMP '2106-01-01'),
                             timestamp // 1000 * 1000000, NULL)) AS written_at
    FROM review_feed
)
SELECT feed_seq, has_image,
       make_timestamp(epoch_us(received_at)) AS received_at,
       coalesce(asin, '') AS asin,
       coalesce(user_id, '') AS user_id,
       coalesce(parent_asin, '') AS parent_asin,
       coalesce(title, '') AS title,
       coalesce(if(has_image, replace(text, '<br /><br />', chr(10)), text), '') AS text,
       rating AS raw_rating,
       try_cast(trunc(rating) AS SMALLINT) AS rating,
       votes AS helpful_vote,
       coalesce(verified_purchase, false) AS verified_purchase,
       written_at AS timestamp,
       images[1] AS image,
       coalesce(rating BETWEEN 0 AND 255, false)
           AND (timestamp IS NULL OR written_at IS NOT NULL)
           AND (votes IS NOT NULL
                OR regexp_full_match(coalesce(helpful_vote, ''), '(?i)[\s\v\x85\p{Z}]*|null'))
           AND NOT (has_image AND (text IS NULL OR images[1] IS NULL)) AS valid
FROM fields
