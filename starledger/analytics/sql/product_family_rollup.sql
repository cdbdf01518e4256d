WITH sized AS (
    SELECT *, count(*) OVER same_variant AS size, avg(rating) OVER same_variant AS variant_rating
    FROM current_reviews
    WINDOW same_variant AS (PARTITION BY parent_asin, asin)
)
SELECT parent_asin, count(DISTINCT asin) AS variants, count(*) AS review_count,
       count(DISTINCT user_id) AS unique_reviewers, avg(rating) AS avg_rating,
       first(asin ORDER BY size DESC, asin) AS top_asin, max(size) / count(*) AS top_asin_share,
       min(variant_rating) AS lowest_variant_rating, max(variant_rating) AS highest_variant_rating
FROM sized
GROUP BY parent_asin
