WITH mended AS (
    SELECT ingest_seq, ingest_ts, lower(trim(platform, ' ')) AS platform, item_id,
           trim(reviewer_name, ' ') AS reviewer_name, review_time, rating,
           trim(comment, ' ') AS comment,
           CASE
               WHEN contains(lower(sentiment_label), 'positive') THEN 'positive'
               WHEN contains(lower(sentiment_label), 'negative') THEN 'negative'
               WHEN sentiment_label IS NOT NULL THEN 'neutral'
           END AS sentiment_label,
           review_time::DATE AS review_date, strftime(review_time, '%Y-%m') AS year_month,
           count(*) AS copies
    FROM staged_reviews
    GROUP BY ALL
),
judged AS (
    SELECT *,
           CASE
               WHEN platform IS NULL OR platform NOT IN ('shopee', 'lazada') THEN 'bad_platform'
               WHEN item_id IS NULL THEN 'missing_item'
               WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
               WHEN comment IS NULL OR length(comment) <= 3 THEN 'short_comment'
               WHEN review_time IS NULL THEN 'missing_time'
           END AS broken
    FROM mended
)
SELECT * EXCLUDE (ingest_ts, broken),
       coalesce(broken, if(row_number() OVER arrivals = 1, 'kept', 'repeated')) AS outcome
FROM judged
WINDOW arrivals AS (
    PARTITION BY broken, platform, item_id, reviewer_name, review_time ORDER BY ingest_ts, ingest_seq)
