-- uses: data_files
WITH arrivals AS (
    SELECT pieces[2] AS platform, modified_at::DATE AS arrival_date, size_bytes
    FROM data_files
    WHERE pieces[1] = 'raw' AND pieces[2] IN ('shopee', 'lazada')
        AND size_bytes > 0 AND ends_with(object_key, '.parquet')
),
calendar AS (
    SELECT unnest(['shopee', 'lazada']) AS platform, arrival_date
    FROM (
        SELECT unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY))::DATE
        FROM arrivals
    ) AS days(arrival_date)
)
SELECT platform, arrival_date, count(size_bytes) AS file_count,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       (arrival_date - max(if(count(size_bytes) > 0, arrival_date, NULL))
           OVER (PARTITION BY platform ORDER BY arrival_date))::INT AS days_since_arrival
FROM calendar LEFT JOIN arrivals USING (platform, arrival_date)
GROUP BY platform, arrival_date
