WITH mended AS (
    SELECT DISTINCT feed_seq, timestamp AS millis, coalesce(text, '') AS raw_text,
           coalesce(list_count(images) > 0, false) AS keeps_image,
           regexp_replace(coalesce(helpful_vote, ''), '^[\s\v]+|[\s\v]+$', '', 'g') AS written,
           if(regexp_full_match(written, '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)'),
              try_cast(replace(written, ',', '') AS BIGINT), NULL) AS votes
    FROM review_feed
)
SELECT DISTINCT feed_seq, asin, user_id, parent_asin, title,
       if(keeps_image, replace(raw_text, '<br /><br />', chr(10)), raw_text) AS text,
       rating, votes AS helpful_vote, verified_purchase, timestamp
FROM cleaned_feed JOIN mended USING (feed_seq)
WHERE NOT valid
  AND raw_rating BETWEEN 0 AND 255
  AND (millis IS NULL OR timestamp IS NOT NULL)
  AND (votes IS NOT NULL OR regexp_full_match(written, '(?i)[\s\v\x85\p{Z}]*|null'))
