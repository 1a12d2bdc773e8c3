-- uses: valid_rows
SELECT platform, rating,
       if(sentiment_label IN ('positive', 'negative', 'neutral'), sentiment_label, 'unlabelled')
           AS label,
       count(*) AS review_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY platform, rating) AS pct_of_rating,
       (label = 'positive' AND rating <= 2) OR (label = 'negative' AND rating >= 4) AS contradicts
FROM valid_rows
WHERE platform IS NOT NULL
GROUP BY platform, rating, label
