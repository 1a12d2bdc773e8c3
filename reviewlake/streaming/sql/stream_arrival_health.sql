-- uses: cleaned_rows
SELECT platform, date_trunc('hour', ingest_ts) AS hour_start, count(*) AS rows_arrived,
       count(*) FILTER (NOT good) AS rejected,
       count(*) FILTER (review_time < ingest_ts - INTERVAL 24 HOUR) AS late,
       count(*) FILTER (review_time IS NULL) AS undated, max(ingest_ts) AS last_ingest
FROM cleaned_rows
GROUP BY ALL
