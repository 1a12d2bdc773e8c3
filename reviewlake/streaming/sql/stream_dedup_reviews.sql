-- When files arrive in time order, the copy that is passed on is the first good one.
-- uses: unstaged_rows
SELECT platform, item_id, reviewer_name, review_time, ingest_seq, rating, comment
FROM unstaged_rows
WHERE good
QUALIFY row_number() OVER (
    PARTITION BY platform, item_id, reviewer_name, review_time ORDER BY ingest_ts, ingest_seq) = 1
