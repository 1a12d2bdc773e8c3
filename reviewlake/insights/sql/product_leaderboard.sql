-- uses: product_rows
SELECT platform, item_id, latest_name AS product_name, count(*) AS total_reviews,
       count(*) FILTER (sentiment_label = 'positive') AS positive_count,
       100 * positive_count / total_reviews AS positive_pct, avg(rating) AS avg_rating,
       row_number() OVER (
           PARTITION BY platform ORDER BY positive_pct DESC, total_reviews DESC, item_id
       ) AS platform_rank
FROM product_rows
GROUP BY platform, item_id, latest_name
HAVING count(*) >= 5
