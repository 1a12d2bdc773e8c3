-- What each platform's raw folder of each day should hold, in however many files.
SELECT platform, ingest_ts::DATE AS ingest_date, count(*) AS row_count,
       count(DISTINCT item_id) AS item_count,
       coalesce(sum(length(comment)), 0)::BIGINT AS comment_chars,
       min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest
FROM (
    SELECT platform, ingest_ts, item_id::VARCHAR AS item_id, comment FROM shopee_raw
    UNION ALL
    SELECT platform, ingest_ts, item_id, comment FROM lazada_raw
)
GROUP BY ALL
