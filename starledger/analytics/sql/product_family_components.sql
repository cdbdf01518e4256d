WITH RECURSIVE listings AS (
    SELECT DISTINCT asin, nullif(parent_asin, '') AS parent FROM reviews WHERE asin <> ''
), reach(asin, other) AS (
    SELECT asin, asin FROM listings
    UNION
    SELECT reach.asin, b.asin
    FROM reach JOIN listings a ON a.asin = reach.other JOIN listings b USING (parent)
), members AS (
    SELECT asin, min(other) AS family_id, count(*) AS family_asins FROM reach GROUP BY asin
), parents AS (
    SELECT family_id, count(DISTINCT parent) AS family_parents
    FROM members JOIN listings USING (asin)
    GROUP BY family_id
)
SELECT asin, family_id, family_asins, family_parents FROM members JOIN parents USING (family_id)
