-- The raw rows, followed by the rows that collecting adds.
-- uses: union_sources, collect_shopee_reviews, collect_lazada_reviews, decoded_payloads
SELECT platform, item_id, product_name, rating, comment, reviewer_name, review_time, ingest_ts,
       ingest_seq
FROM union_sources
UNION ALL
SELECT platform, collected.item_id, product_name, rating, comment, reviewer_name, review_time,
       fetched_at,
       coalesce((SELECT max(ingest_seq) FROM union_sources), 0)
           + row_number() OVER (ORDER BY payload_id, pos)
FROM (
    SELECT * FROM collect_shopee_reviews
    UNION ALL BY NAME
    SELECT * REPLACE (if(length(item_id) <= 18, try_cast(item_id AS BIGINT), NULL) AS item_id)
    FROM collect_lazada_reviews
) AS collected
JOIN decoded_payloads USING (payload_id)
