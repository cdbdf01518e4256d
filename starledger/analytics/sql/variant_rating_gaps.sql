WITH starred AS (
    SELECT parent_asin, asin, rating FROM current_reviews
    WHERE rating BETWEEN 1 AND 5 AND asin <> '' AND parent_asin <> ''
), compared AS (
    SELECT parent_asin, v.asin, var_pop(rating) AS variance,
           count(*) FILTER (r.asin = v.asin) AS review_count,
           avg(rating) FILTER (r.asin = v.asin) AS avg_rating,
           count(*) FILTER (r.asin <> v.asin) AS sibling_count,
           avg(rating) FILTER (r.asin <> v.asin) AS sibling_avg_rating
    FROM (SELECT DISTINCT parent_asin, asin FROM starred) v JOIN starred r USING (parent_asin)
    GROUP BY parent_asin, v.asin
    HAVING least(review_count, sibling_count) >= 5
)
SELECT * EXCLUDE (variance),
       (avg_rating - sibling_avg_rating)
           / sqrt(nullif(variance, 0) * (1 / review_count + 1 / sibling_count)) AS z_score,
       coalesce(round(z_score, 9) < -3, false) AS is_weak
FROM compared
