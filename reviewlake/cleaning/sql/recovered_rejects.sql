-- uses: cleaned_rows
SELECT bad.platform, bad.ingest_seq, bad.item_id, bad.ingest_ts AS rejected_at,
       later.ingest_seq AS recovered_seq, later.ingest_ts AS recovered_at
FROM cleaned_rows AS bad
JOIN cleaned_rows AS later
    ON bad.platform = later.platform
    AND bad.item_id = later.item_id
    AND bad.reviewer_name IS NOT DISTINCT FROM later.reviewer_name
    AND bad.review_time IS NOT DISTINCT FROM later.review_time
    AND bad.ingest_ts < later.ingest_ts
WHERE later.good AND NOT bad.good
QUALIFY row_number() OVER (
    PARTITION BY bad.platform, bad.ingest_seq ORDER BY later.ingest_ts, later.ingest_seq) = 1
