-- uses: mart_daily_sentiment
SELECT * FROM mart_daily_sentiment
