-- uses: counterfeit_hits
WITH marked AS (
    SELECT *, review_time - INTERVAL 24 HOUR
        > lag(review_time) OVER (PARTITION BY platform, item_id ORDER BY review_time) AS opens
    FROM counterfeit_hits
    WHERE review_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY platform, item_id ORDER BY review_time)
        AS incident
    FROM marked
)
SELECT platform, item_id, min(review_time) AS started_at, max(review_time) AS last_hit_at,
       count(*) AS hits
FROM numbered
GROUP BY platform, item_id, incident
HAVING count(*) >= 2
