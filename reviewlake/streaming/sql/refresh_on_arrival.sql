-- uses: best_copies
SELECT latest_name AS product_name, platform, rating::SMALLINT AS rating, count(*) AS review_count,
       (count(*) * 100000 // sum(count(*)) OVER (PARTITION BY latest_name, platform) + 5)
           // 10 / 100 AS pct_of_total
FROM (
    SELECT *, first_value(trim(product_name, ' ')) OVER (
        PARTITION BY platform, item_id ORDER BY review_time DESC NULLS FIRST, ingest_seq DESC
    ) AS latest_name
    FROM best_copies
    WHERE good
)
GROUP BY latest_name, platform, rating
