-- uses: valid_rows, title_brands
SELECT title_brand AS brand, year_month,
       count(*) FILTER (platform = 'shopee') AS shopee_reviews,
       count(*) FILTER (platform = 'lazada') AS lazada_reviews,
       avg(points) FILTER (platform = 'shopee') / 10000 AS shopee_sentiment,
       avg(points) FILTER (platform = 'lazada') / 10000 AS lazada_sentiment,
       shopee_sentiment - lazada_sentiment AS sentiment_gap
FROM valid_rows JOIN title_brands ON product_name = title
WHERE platform IN ('shopee', 'lazada') AND year_month IS NOT NULL
GROUP BY title_brand, year_month
