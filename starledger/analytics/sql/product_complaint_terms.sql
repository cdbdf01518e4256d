WITH counts AS (
    SELECT parent_asin, term, count(*) AS review_count,
           (SELECT count(DISTINCT parent_asin) FROM current_reviews WHERE rating IN (1, 2))
               / count(*) OVER (PARTITION BY term) AS rarity
    FROM review_terms
    WHERE rating IN (1, 2)
    GROUP BY parent_asin, term
)
SELECT parent_asin,
       (row_number() OVER (
           PARTITION BY parent_asin
           ORDER BY round(review_count * ln(rarity), 9) DESC, term))::INT AS rank,
       term, review_count, review_count * ln(rarity) AS score
FROM counts
WHERE review_count >= 2 AND rarity > 1
QUALIFY rank <= 5
