-- uses: valid_rows, comment_topics
WITH negative AS (
    SELECT coalesce(brand, 'unknown') AS brand, coalesce(flash_sale = 'Yes', false) AS on_sale,
           comment
    FROM valid_rows
    WHERE sentiment_label = 'negative'
)
SELECT brand, on_sale, coalesce(topic, 'other') AS topic, count(*) AS complaints,
       100 * count(*) / first(total) AS pct_of_negative
FROM (SELECT *, count(*) OVER (PARTITION BY brand, on_sale) AS total FROM negative)
LEFT JOIN comment_topics USING (comment)
GROUP BY 1, 2, 3
