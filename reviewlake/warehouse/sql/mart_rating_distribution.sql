-- uses: product_rows
SELECT latest_name AS product_name, platform, rating, count(*) AS review_count,
       (count(*) * 100000 // sum(count(*)) OVER (PARTITION BY latest_name, platform) + 5)
           // 10 / 100 AS pct_of_total
FROM product_rows
GROUP BY latest_name, platform, rating
