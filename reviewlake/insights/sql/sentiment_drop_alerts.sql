-- uses: product_rows
WITH labelled AS (
    SELECT platform, item_id, review_date, sentiment_label = 'positive' AS positive
    FROM product_rows
    WHERE sentiment_label IN ('positive', 'negative', 'neutral')
),
periods AS (
    SELECT platform, item_id, alert_date,
           count(*) FILTER (alert_date - review_date < 7) AS recent,
           count(*) FILTER (alert_date - review_date < 7 AND positive) AS recent_positive,
           count(*) - recent AS baseline,
           count(*) FILTER (positive) - recent_positive AS baseline_positive
    FROM (SELECT DISTINCT platform, item_id, review_date AS alert_date FROM labelled)
    JOIN labelled USING (platform, item_id)
    WHERE alert_date - review_date BETWEEN 0 AND 34
    GROUP BY platform, item_id, alert_date
)
SELECT platform, item_id, alert_date,
       recent AS recent_reviews, 100 * recent_positive / recent AS recent_positive_pct,
       baseline AS baseline_reviews, 100 * baseline_positive / baseline AS baseline_positive_pct
FROM periods
WHERE least(recent, baseline) >= 5
    AND 5 * (baseline_positive * recent - recent_positive * baseline) >= recent * baseline
