WITH stored AS (
    SELECT stars, (count(rating) + 1) / sum(count(rating) + 1) OVER () AS share
    FROM range(6) AS classes(stars)
    LEFT JOIN current_reviews ON stars = if(rating BETWEEN 1 AND 5, rating, 0)
    GROUP BY stars
), files AS (
    SELECT file_path, count(*) AS valid_lines, unnest(range(6)) AS stars,
           list(if(rating BETWEEN 1 AND 5, rating, 0)) AS ratings
    FROM cleaned_lines WHERE reason IS NULL GROUP BY file_path
), cells AS (
    SELECT file_path, valid_lines, valid_lines * share AS expected,
           len([rating FOR rating IN ratings IF rating = stars]) AS observed
    FROM files JOIN stored USING (stars)
)
SELECT file_path, valid_lines, sum(abs(observed - expected)) / valid_lines / 2 AS distance,
       2 * sum(observed * ln(greatest(observed, 1) / expected)) AS chi_square,
       distance >= 0.1 AND chi_square > 20.515 AS drifted
FROM cells
GROUP BY file_path, valid_lines
