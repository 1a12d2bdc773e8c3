-- uses: delivery_rows
SELECT delivery_days, count(*) AS total_reviews,
       100 * count(*) FILTER (sentiment_label = 'negative') / count(*) AS negative_pct,
       avg(rating) AS avg_rating,
       (SELECT nullif(corr(delivery_days, (sentiment_label = 'negative')::INT), 'NaN'::DOUBLE)
        FROM delivery_rows) AS overall_correlation
FROM delivery_rows
GROUP BY delivery_days
