-- uses: sentiment_measures
SELECT day AS report_date, on_platform AS platform, name AS product_name, measures.*
FROM sentiment_measures
WHERE grain = 'name and day'
