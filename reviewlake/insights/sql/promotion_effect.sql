-- uses: priced_rows
SELECT coalesce(latest_brand, 'unknown') AS brand,
       count(*) FILTER (flash_sale = 'Yes') AS sale_reviews,
       count(*) FILTER (flash_sale = 'No') AS regular_reviews,
       avg(rating) FILTER (flash_sale = 'Yes') AS sale_avg_rating,
       avg(rating) FILTER (flash_sale = 'No') AS regular_avg_rating,
       avg(amount) FILTER (flash_sale = 'Yes') AS sale_avg_price,
       avg(amount) FILTER (flash_sale = 'No') AS regular_avg_price,
       var_samp(amount) AS price_variance
FROM priced_rows
WHERE flash_sale IN ('Yes', 'No')
GROUP BY 1
