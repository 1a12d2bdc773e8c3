-- uses: listed_products
SELECT platform, item_id, payload_id, pos, brand, last_fetched_at
FROM listed_products
WHERE last_fetched_at IS NULL OR last_fetched_at <= fetched_at - INTERVAL 23 HOUR
