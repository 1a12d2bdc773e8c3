-- uses: stg_reviews, dim_product, fact_reviews, mart_daily_sentiment
SELECT *, violations = 0 AS passed
FROM (VALUES
    ('stg_reviews', 'platform', 'not_null', (SELECT count(*) - count(platform) FROM stg_reviews)),
    ('stg_reviews', 'rating', 'not_null', (SELECT count(*) - count(rating) FROM stg_reviews)),
    ('stg_reviews', 'comment', 'not_null', (SELECT count(*) - count(comment) FROM stg_reviews)),
    ('stg_reviews', 'platform', 'accepted_values',
        (SELECT count(DISTINCT platform) FROM stg_reviews
         WHERE platform NOT IN ('shopee', 'lazada'))),
    ('stg_reviews', 'rating', 'accepted_values',
        (SELECT count(DISTINCT rating) FROM stg_reviews WHERE rating NOT BETWEEN 1 AND 5)),
    ('stg_reviews', 'sentiment_label', 'accepted_values',
        (SELECT count(DISTINCT sentiment_label) FROM stg_reviews
         WHERE sentiment_label NOT IN ('positive', 'negative', 'neutral'))),
    ('dim_product', 'product_key', 'not_null',
        (SELECT count(*) - count(product_key) FROM dim_product)),
    ('dim_product', 'item_id', 'not_null', (SELECT count(*) - count(item_id) FROM dim_product)),
    ('dim_product', 'platform', 'not_null', (SELECT count(*) - count(platform) FROM dim_product)),
    ('dim_product', 'product_key', 'unique',
        (SELECT count(*)
         FROM (SELECT product_key FROM dim_product GROUP BY ALL HAVING count(*) > 1))),
    ('fact_reviews', 'review_key', 'not_null',
        (SELECT count(*) - count(review_key) FROM fact_reviews)),
    ('fact_reviews', 'product_key', 'not_null',
        (SELECT count(*) - count(product_key) FROM fact_reviews)),
    ('fact_reviews', 'review_key', 'unique',
        (SELECT count(*)
         FROM (SELECT review_key FROM fact_reviews GROUP BY ALL HAVING count(*) > 1))),
    ('fact_reviews', 'product_key', 'relationships',
        (SELECT count(product_key) FROM fact_reviews ANTI JOIN dim_product USING (product_key))),
    ('mart_daily_sentiment', 'report_date', 'not_null',
        (SELECT count(*) - count(report_date) FROM mart_daily_sentiment)),
    ('mart_daily_sentiment', 'platform', 'not_null',
        (SELECT count(*) - count(platform) FROM mart_daily_sentiment))
) AS checks(table_name, column_name, check_name, violations)
