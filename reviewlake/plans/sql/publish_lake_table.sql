-- uses: process_reviews_full, process_reviews_incremental
SELECT stage, nullif(platform, '') AS platform, nullif(year_month, '') AS year_month,
       count(*) AS row_count, count(*) FILTER (sentiment_label = 'negative') AS negative_count,
       sum(rating)::BIGINT AS rating_sum, max(review_time) AS last_review_time
FROM (
    SELECT unnest(['initial', 'appended']) AS stage, * FROM staged_reviews
    UNION ALL BY NAME
    SELECT 'appended' AS stage, * FROM process_reviews_incremental
    UNION ALL BY NAME
    SELECT 'replaced' AS stage, * FROM process_reviews_full
)
GROUP BY ALL
