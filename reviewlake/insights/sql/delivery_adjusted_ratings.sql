-- uses: product_rows, comment_topics
SELECT platform, item_id, count(*) AS total_reviews,
       count(*) FILTER (complains) AS delivery_complaints, avg(rating) AS avg_rating,
       avg(rating) FILTER (NOT complains) AS adjusted_rating
FROM (
    SELECT *, sentiment_label IS NOT DISTINCT FROM 'negative'
        AND comment IN (SELECT comment FROM comment_topics WHERE topic = 'delivery') AS complains
    FROM product_rows
)
GROUP BY ALL
