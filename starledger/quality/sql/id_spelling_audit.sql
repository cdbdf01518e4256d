WITH spellings AS (
    SELECT id_column, id, count(*) AS review_count
    FROM (UNPIVOT (SELECT asin, user_id, parent_asin FROM current_reviews)
          ON asin, user_id, parent_asin INTO NAME id_column VALUE id)
    GROUP BY id_column, id
)
SELECT *, first(id) OVER alike AS usual_id, first(review_count) OVER alike AS usual_review_count
FROM spellings
WINDOW alike AS (
    PARTITION BY id_column, upper(trim(id, E' \t\r\n')) ORDER BY review_count DESC, length(id), id
)
QUALIFY id <> usual_id
