-- The delays whose quantiles the arrival sketches estimate.
-- uses: union_sources
SELECT platform, ingest_ts::DATE AS arrival_date,
       list_sort(list(floor((epoch_us(ingest_ts) - epoch_us(review_time)) / 1e6)::BIGINT)) AS delays
FROM union_sources
WHERE review_time IS NOT NULL
GROUP BY ALL
