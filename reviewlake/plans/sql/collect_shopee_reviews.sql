-- uses: shopee_payload_reviews, due_fetches
SELECT payload_id, pos, brand, try_cast(item_id AS BIGINT) AS item_id, product_name, total_like,
       rating, comment, reviewer_name, review_time
FROM shopee_payload_reviews JOIN due_fetches USING (payload_id)
