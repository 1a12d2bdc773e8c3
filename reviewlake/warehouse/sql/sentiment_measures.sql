-- The sentiment measures at each grain that a mart reports. To round half away from zero exactly,
-- a ratio is cut off after one more digit, 5 is added, and that digit is dropped.
-- uses: valid_rows, product_rows
WITH grouped AS (
    SELECT *, 'name and day' AS grain, platform AS on_platform, latest_name AS name,
           review_date AS day
    FROM product_rows
    UNION ALL BY NAME
    SELECT *, 'name' AS grain, platform AS on_platform, latest_name AS name FROM product_rows
    UNION ALL BY NAME
    SELECT *, 'item and day' AS grain, platform AS on_platform, item_id AS item, review_date AS day
    FROM product_rows
    UNION ALL BY NAME
    SELECT *, 'brand and month' AS grain, coalesce(latest_brand, 'unknown') AS name,
           year_month AS month
    FROM product_rows
    UNION ALL BY NAME
    SELECT *, 'platform and month' AS grain, platform AS on_platform, year_month AS month
    FROM valid_rows
)
SELECT grain, on_platform, name, item, day, month,
       {
           'total_reviews': count(*),
           'avg_rating': (sum(rating) * 1000 // count(*) + 5) // 10 / 100,
           'avg_sentiment': sign(sum(points))
               * ((abs(sum(points)) * 10 // nullif(count(points), 0) + 5) // 10) / 10000,
           'positive_count': count(*) FILTER (sentiment_label = 'positive'),
           'negative_count': count(*) FILTER (sentiment_label = 'negative'),
           'neutral_count': count(*) FILTER (sentiment_label = 'neutral'),
           'positive_pct': (count(*) FILTER (sentiment_label = 'positive') * 100000 // count(*) + 5)
               // 10 / 100
       } AS measures,
       count(DISTINCT (platform, item_id)) AS products,
       min(review_date) AS first_review_date, max(review_date) AS last_review_date,
       sum(total_like)::BIGINT AS total_helpful_votes, max(ingest_ts)::DATE AS last_changed_on
FROM grouped
GROUP BY grain, on_platform, name, item, day, month
