-- uses: cleaned_rows
SELECT grouping(platform) = 1 AS is_total, platform, count(*) AS raw_rows,
       count(DISTINCT (platform, item_id, reviewer_name, review_time)) AS unique_reviews,
       count(DISTINCT (platform, item_id)) FILTER (item_id IS NOT NULL) AS products,
       count(DISTINCT brand) AS brands,
       100 * (raw_rows - unique_reviews) / nullif(raw_rows, 0) AS duplicate_pct
FROM cleaned_rows
GROUP BY ROLLUP (platform)
