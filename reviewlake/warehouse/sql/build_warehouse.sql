-- uses: stg_reviews, dim_product, fact_reviews
-- uses: mart_daily_sentiment, mart_product_summary, mart_rating_distribution
SELECT 'staging' AS layer, 'stg_reviews' AS model, count(*) AS row_count, count(*) AS review_total
FROM stg_reviews
UNION ALL
SELECT 'warehouse', 'dim_product', count(*), NULL FROM dim_product
UNION ALL
SELECT 'warehouse', 'fact_reviews', count(*), count(*) FROM fact_reviews
UNION ALL
SELECT 'marts', 'mart_daily_sentiment', count(*), coalesce(sum(total_reviews), 0)::BIGINT
FROM mart_daily_sentiment
UNION ALL
SELECT 'marts', 'mart_product_summary', count(*), coalesce(sum(total_reviews), 0)::BIGINT
FROM mart_product_summary
UNION ALL
SELECT 'marts', 'mart_rating_distribution', count(*), coalesce(sum(review_count), 0)::BIGINT
FROM mart_rating_distribution
