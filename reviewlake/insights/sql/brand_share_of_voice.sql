-- uses: product_rows
SELECT platform, coalesce(latest_brand, 'unknown') AS brand, count(*) AS total_reviews,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY platform) AS voice_pct,
       100 * count(*) FILTER (sentiment_label = 'positive') / count(*) AS positive_pct,
       100 * count(*) FILTER (sentiment_label = 'negative') / count(*) AS negative_pct,
       100 * count(*) FILTER (sentiment_label = 'neutral') / count(*) AS neutral_pct
FROM product_rows
GROUP BY 1, 2
