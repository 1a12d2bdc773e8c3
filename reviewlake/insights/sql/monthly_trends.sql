-- uses: sentiment_measures
SELECT on_platform AS platform, month AS year_month, measures.*,
       lag(month) OVER by_month AS previous_month,
       measures.total_reviews - lag(measures.total_reviews) OVER by_month AS review_change,
       round(measures.positive_pct - lag(measures.positive_pct) OVER by_month, 2)
           AS positive_pct_change
FROM sentiment_measures
WHERE grain = 'platform and month' AND on_platform IS NOT NULL AND month IS NOT NULL
WINDOW by_month AS (PARTITION BY on_platform ORDER BY month)
