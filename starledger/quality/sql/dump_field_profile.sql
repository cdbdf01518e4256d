WITH members AS (
    SELECT file_path, line_no, member.key AS field, member.id::BIGINT AS place,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS kind
    FROM dump_objects, json_each(record) AS member
    UNION ALL
    SELECT file_path, line_no, unnest([
               'asin', 'user_id', 'parent_asin', 'title', 'text', 'rating', 'helpful_vote',
               'verified_purchase', 'timestamp', 'images']), -1, 'absent'
    FROM dump_objects WHERE record IS NOT NULL
), last_values AS (
    SELECT file_path, line_no, field, arg_max(kind, place) AS json_type FROM members GROUP BY ALL
)
SELECT field, json_type, count(*) AS line_count, count(DISTINCT file_path) AS file_count
FROM last_values
GROUP BY ALL
