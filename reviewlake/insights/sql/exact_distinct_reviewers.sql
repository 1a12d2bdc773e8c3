-- The counts that the reviewer sketches estimate.
-- uses: valid_rows
SELECT brand, year_month, count(*) AS total_reviews,
       count(DISTINCT (platform, reviewer_name)) AS reviewers
FROM (SELECT * REPLACE (coalesce(brand, 'unknown') AS brand) FROM valid_rows)
WHERE platform IS NOT NULL AND year_month IS NOT NULL AND reviewer_name NOT IN ('', 'anon')
GROUP BY GROUPING SETS ((brand, year_month), (brand))
