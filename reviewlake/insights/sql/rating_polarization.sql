-- uses: product_rows
SELECT platform, item_id, count(*) AS total_reviews,
       avg((rating = 1)::INT) AS share_1, avg((rating = 2)::INT) AS share_2,
       avg((rating = 3)::INT) AS share_3, avg((rating = 4)::INT) AS share_4,
       avg((rating = 5)::INT) AS share_5,
       2 * least(share_1 + share_2, share_4 + share_5) AS polarization
FROM product_rows
GROUP BY platform, item_id
