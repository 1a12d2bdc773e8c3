-- uses: valid_rows
SELECT platform, review_date AS report_date, count(*) AS total_reviews,
       avg(points) / 10000 AS avg_sentiment, lag(review_date) OVER by_day AS previous_date,
       (avg(points) - lag(avg(points)) OVER by_day) / 10000 AS sentiment_change
FROM valid_rows
WHERE platform IS NOT NULL AND review_date IS NOT NULL
GROUP BY platform, review_date
WINDOW by_day AS (PARTITION BY platform ORDER BY review_date)
