-- uses: cleaned_rows
SELECT first(ingest_seq ORDER BY ingest_ts, ingest_seq) AS ingest_seq,
       item_id, reviewer_name, comment,
       first(rating ORDER BY ingest_ts, ingest_seq) AS rating,
       min(review_time) AS first_fetched, max(review_time) AS last_fetched,
       count(*) AS copies, count(DISTINCT review_time) AS fetch_times
FROM cleaned_rows
WHERE good AND platform = 'lazada'
GROUP BY item_id, reviewer_name, comment
