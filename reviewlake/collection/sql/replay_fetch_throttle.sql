-- uses: union_sources
WITH RECURSIVE uploads AS (
    SELECT platform, item_id, ingest_ts, count(*) AS row_count
    FROM union_sources
    WHERE item_id IS NOT NULL
    GROUP BY ALL
),
checkpoints AS (
    SELECT platform, item_id, min(ingest_ts) AS set_at FROM uploads GROUP BY ALL
    UNION ALL
    SELECT platform, item_id, min(ingest_ts)
    FROM uploads JOIN checkpoints USING (platform, item_id)
    WHERE ingest_ts >= set_at + INTERVAL 23 HOUR
    GROUP BY ALL
)
SELECT platform, item_id, ingest_ts, row_count, bool_or(set_at = ingest_ts) AS due,
       max(set_at) FILTER (set_at < ingest_ts) AS checkpoint_at
FROM uploads JOIN checkpoints USING (platform, item_id)
GROUP BY ALL
