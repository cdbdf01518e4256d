-- Every dump line as a cleaned record, with the `reason` why it cannot be stored, if any.
WITH fields AS (
    SELECT *,
           ['asin', 'user_id', 'parent_asin', 'title', 'text'] AS string_keys,
           ['small_image_url', 'medium_image_url', 'large_image_url', 'attachment_type']
               AS image_keys,
           try_cast(record ->> 'rating' AS DOUBLE) AS stars,
           try_cast(record ->> 'timestamp' AS HUGEINT) AS millis,
           record ->> 'helpful_vote' AS votes,
           record ->> 'text' AS raw_text,
           json_extract(record, '$.images[*]') AS images,
           coalesce(len(images) > 0, false) AS has_image
    FROM dump_objects
)
SELECT file_path, line_no, line, has_image,
       coalesce(record ->> 'asin', '') AS asin,
       coalesce(record ->> 'user_id', '') AS user_id,
       coalesce(record ->> 'parent_asin', '') AS parent_asin,
       coalesce(record ->> 'title', '') AS title,
       coalesce(if(has_image, replace(raw_text, '<br /><br />', chr(10)), raw_text), '') AS text,
       try_cast(trunc(stars) AS SMALLINT) AS rating,
       try_cast(if(regexp_full_match(votes, '-?[0-9]+'), votes, NULL) AS BIGINT) AS helpful_vote,
       coalesce((record ->> 'verified_purchase') = 'true', false) AS verified_purchase,
       make_timestamp(if(millis >= 0 AND millis < epoch_ms(TIMESTAMP '2106-01-01'),
                         millis // 1000 * 1000000, NULL)::BIGINT) AS timestamp,
       images[1] ->> 'small_image_url' AS small_image_url,
       images[1] ->> 'medium_image_url' AS medium_image_url,
       images[1] ->> 'large_image_url' AS large_image_url,
       images[1] ->> 'attachment_type' AS attachment_type,
       CASE
           WHEN record IS NULL THEN 'bad_json'
           WHEN list_bool_or([json_type(record, k) NOT IN ('VARCHAR', 'NULL') FOR k IN string_keys])
             OR json_type(record, 'rating') IN ('VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT')
             OR json_type(record, 'helpful_vote') IN ('BOOLEAN', 'ARRAY', 'OBJECT')
             OR json_type(record, 'verified_purchase') NOT IN ('BOOLEAN', 'NULL')
             OR NOT regexp_full_match((record -> 'timestamp')::VARCHAR, '-?[0-9]+|null')
             OR json_type(record, 'images') NOT IN ('ARRAY', 'NULL')
             OR list_bool_or([
                    json_type(image) NOT IN ('OBJECT', 'NULL')
                    OR list_bool_or([json_type(image, k) NOT IN ('VARCHAR', 'NULL')
                                     FOR k IN image_keys])
                    FOR image IN images])
               THEN 'bad_type'
           WHEN stars IS NULL OR stars NOT BETWEEN 0 AND 255 THEN 'bad_rating'
           WHEN millis IS NOT NULL AND "timestamp" IS NULL THEN 'bad_timestamp'
           WHEN helpful_vote IS NULL AND NOT regexp_full_match(votes, '(?i)[\s\v\x85\p{Z}]*|null')
               THEN 'bad_helpful_vote'
           WHEN has_image AND raw_text IS NULL THEN 'missing_text'
           WHEN has_image AND NOT coalesce(list_has_all(json_keys(images[1]), image_keys), false)
               THEN 'bad_image'
       END AS reason
FROM fields
