-- Each review payload with the number of reviews that are kept from it.
-- uses: shopee_payload_reviews, lazada_payload_reviews
SELECT *,
       (SELECT count(*) FROM shopee_payload_reviews WHERE payload_id = payload.payload_id)
       + (SELECT count(*) FROM lazada_payload_reviews WHERE payload_id = payload.payload_id) AS kept
FROM decoded_payloads AS payload
WHERE kind = 'reviews' AND platform IN ('shopee', 'lazada')
