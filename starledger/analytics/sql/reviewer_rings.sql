WITH RECURSIVE suspects AS (
    SELECT * FROM dated_reviews WHERE NOT verified_purchase AND user_id <> '' AND asin <> ''
), links AS (
    SELECT a.user_id, b.user_id AS other
    FROM suspects a JOIN suspects b USING (asin, rating, day)
    WHERE a.user_id <> b.user_id
    GROUP BY a.user_id, b.user_id HAVING count(DISTINCT asin) >= 3
), reach(user_id, other) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT reach.user_id, links.other FROM reach JOIN links ON links.user_id = reach.other
)
SELECT user_id, min(other) AS ring_id, count(*) AS ring_size,
       (SELECT count(*) FROM links WHERE links.user_id = reach.user_id) AS linked_users
FROM reach
GROUP BY user_id
