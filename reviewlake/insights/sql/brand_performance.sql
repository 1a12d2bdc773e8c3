-- uses: sentiment_measures
SELECT name AS brand, month AS year_month, products, measures.*
FROM sentiment_measures
WHERE grain = 'brand and month'
