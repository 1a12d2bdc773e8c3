SELECT 'total' AS breakdown, NULL::VARCHAR AS category, count(*) AS row_count,
       max(ingest_ts) AS last_ingest
FROM staged_reviews
UNION ALL
SELECT 'platform', platform, count(*), max(ingest_ts) FROM staged_reviews GROUP BY platform
UNION ALL
SELECT 'label', sentiment_label, count(*), max(ingest_ts) FROM staged_reviews
GROUP BY sentiment_label
