-- The counts that the sketches of most complained-about products estimate.
-- uses: product_rows
SELECT platform, year_month, item_id, count(*) AS negative,
       (sum(count(*)) OVER (PARTITION BY platform, year_month))::BIGINT AS month_total
FROM product_rows
WHERE sentiment_label = 'negative' AND year_month IS NOT NULL
GROUP BY platform, year_month, item_id
