-- uses: cleaned_rows, unstaged_rows
WITH fates AS (
    SELECT platform, ingest_seq,
           CASE
               WHEN row_number() OVER arrivals = 1 THEN 'loaded'
               WHEN (first(ingest_ts) OVER arrivals)::DATE = ingest_ts::DATE THEN 'repeated'
           END AS fate
    FROM unstaged_rows
    WHERE good
    WINDOW arrivals AS (
        PARTITION BY platform, item_id, reviewer_name, review_time ORDER BY ingest_ts, ingest_seq)
)
SELECT ingest_ts::DATE AS arrival_date, platform, count(*) AS rows_read,
       count(*) FILTER (NOT good) AS rejected,
       count(*) FILTER (good AND fate IS NULL) AS known,
       count(*) FILTER (fate = 'repeated') AS repeated,
       count(*) FILTER (fate = 'loaded') AS loaded
FROM cleaned_rows LEFT JOIN fates USING (platform, ingest_seq)
GROUP BY ALL
