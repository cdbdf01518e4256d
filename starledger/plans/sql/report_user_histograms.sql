WITH users AS (
    SELECT user_id, count(*)::HUGEINT AS n,
           sum(rating) AS stars, count_if(verified_purchase) AS bought
    FROM current_reviews GROUP BY user_id HAVING n >= 3 ORDER BY n DESC, user_id LIMIT 1000
), fractions AS (
    SELECT 'total_reviews' AS measure, 30 AS bins, n AS p, 1 AS q FROM users
    UNION ALL SELECT 'avg_rating', 20, stars, n FROM users
    UNION ALL SELECT 'verified_ratio', 20, bought, n FROM users
), spans AS (
    -- Both ends over the common denominator `unit`.
    SELECT measure, bins, 2 * arg_min(q, p / q) * arg_max(q, p / q) AS unit,
           if(min(p / q) = max(p / q), unit // 2, 0) AS margin,
           round(min(p / q) * unit)::HUGEINT - margin AS low,
           round(max(p / q) * unit)::HUGEINT + margin AS high
    FROM fractions GROUP BY measure, bins
), edges AS (
    SELECT measure, bins, bin::INT AS bin, unit * bins AS scale,
           low * bins + bin * (high - low) AS lo, low * bins + (bin + 1) * (high - low) AS hi
    FROM spans, unnest(range(bins)) AS numbers(bin)
)
SELECT measure, bin, lo / scale AS bin_lo, hi / scale AS bin_hi,
       count(*) FILTER (p * scale >= lo * q AND (p * scale < hi * q OR bin = bins - 1)) AS users
FROM edges JOIN fractions USING (measure, bins)
GROUP BY 1, 2, 3, 4
