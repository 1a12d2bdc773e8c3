-- uses: priced_rows
WITH regular AS (
    SELECT * FROM priced_rows WHERE flash_sale = 'No' AND review_date IS NOT NULL
),
changes AS (
    SELECT platform, item_id, review_date AS change_date, max(amount) AS new_price,
           lag(max(amount)) OVER (PARTITION BY platform, item_id ORDER BY review_date) AS old_price
    FROM regular
    WHERE amount IS NOT NULL
    GROUP BY platform, item_id, review_date
    QUALIFY new_price <> old_price
)
SELECT platform, item_id, change_date, old_price, new_price,
       count(*) FILTER (review_date < change_date) AS reviews_before,
       avg(rating) FILTER (review_date < change_date) AS avg_rating_before,
       count(*) FILTER (review_date >= change_date) AS reviews_after,
       avg(rating) FILTER (review_date >= change_date) AS avg_rating_after
FROM changes JOIN regular USING (platform, item_id)
WHERE review_date - change_date BETWEEN -14 AND 13
GROUP BY ALL
