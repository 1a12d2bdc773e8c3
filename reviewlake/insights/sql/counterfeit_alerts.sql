-- uses: counterfeit_hits
SELECT *, prior_hits / 7 AS prior_daily_mean
FROM (
    SELECT platform, item_id, review_date AS alert_date, count(*) AS hits,
           coalesce(sum(count(*)) OVER (
               PARTITION BY platform, item_id ORDER BY review_date
               RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
           ), 0)::BIGINT AS prior_hits
    FROM counterfeit_hits
    WHERE review_date IS NOT NULL
    GROUP BY platform, item_id, review_date
)
WHERE hits >= 2 AND 7 * hits >= 2 * prior_hits
