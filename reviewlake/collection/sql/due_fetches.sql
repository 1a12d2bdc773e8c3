-- Per listed product, the first due fetch that has reviews.
-- uses: review_fetches, listed_products
SELECT min(fetched.payload_id) AS payload_id, listed.brand, listed.product_name
FROM review_fetches AS fetched
JOIN listed_products AS listed USING (platform, item_id)
WHERE kept > 0 AND NOT coalesce(last_fetched_at > fetched.fetched_at - INTERVAL 23 HOUR, false)
GROUP BY platform, item_id, listed.brand, listed.product_name
