-- Compares every two products that share a word.
-- uses: product_rows
WITH titles AS (
    SELECT platform, item_id, avg(rating) AS avg_rating,
           list_distinct(regexp_extract_all(nfc_normalize(lower(latest_name)), '[\pL\pM\p{Nd}]+'))
               AS words
    FROM product_rows
    GROUP BY platform, item_id, latest_name
),
title_words AS (
    SELECT platform, item_id, avg_rating, len(words) AS size, unnest(words) AS word FROM titles
)
SELECT lazada.item_id AS lazada_item_id, shopee.item_id AS shopee_item_id,
       count(*) / (first(lazada.size + shopee.size) - count(*)) AS similarity,
       first(lazada.avg_rating) AS lazada_avg_rating, first(shopee.avg_rating) AS shopee_avg_rating
FROM title_words AS lazada JOIN title_words AS shopee USING (word)
WHERE lazada.platform = 'lazada' AND shopee.platform = 'shopee'
GROUP BY lazada.item_id, shopee.item_id
HAVING similarity >= 0.75
QUALIFY row_number() OVER (PARTITION BY lazada.item_id ORDER BY similarity DESC, shopee.item_id) = 1
