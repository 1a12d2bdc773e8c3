-- The first good copy of each review, or its first copy if none is good.
-- uses: cleaned_rows
SELECT *, count(*) OVER review AS copies
FROM cleaned_rows
WINDOW review AS (PARTITION BY platform, item_id, reviewer_name, review_time)
QUALIFY row_number() OVER (review ORDER BY good DESC, ingest_ts, ingest_seq) = 1
