WITH starred AS (
    SELECT * FROM current_reviews WHERE rating BETWEEN 1 AND 5
), scored AS (
    SELECT asin, count(*) AS review_count, avg(rating) AS avg_rating,
           (sum(rating) + 10 * (SELECT avg(rating) FROM starred)) / (count(*) + 10) AS score
    FROM starred
    GROUP BY asin
)
SELECT *, row_number() OVER (ORDER BY score DESC, review_count DESC, asin) AS rank FROM scored
