-- uses: lazada_payload_reviews, due_fetches
SELECT payload_id, pos, item_id, product_name, rating, comment, reviewer_name, review_time
FROM lazada_payload_reviews JOIN due_fetches USING (payload_id)
