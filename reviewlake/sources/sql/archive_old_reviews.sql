SELECT if(age < 30, 'hot', 'cold') AS tier, platform, year_month, count(*) AS row_count,
       min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest
FROM (SELECT *, max(ingest_ts::DATE) OVER () - ingest_ts::DATE AS age FROM staged_reviews)
GROUP BY ALL
