-- uses: decoded_payloads
SELECT payload_id, (n - 1)::INT AS pos, item_id,
       coalesce((element ->> 'liked_count')::INT, 0) AS total_like,
       coalesce((element ->> 'rating_star')::INT, 0) AS rating,
       element ->> 'comment' AS comment,
       coalesce(element ->> 'author_username', 'anon') AS reviewer_name,
       coalesce(make_timestamp((element ->> 'ctime')::BIGINT * 1000000), fetched_at) AS review_time
FROM decoded_payloads,
     unnest(json_extract(document, '$.data.ratings[*]')) WITH ORDINALITY AS elements(element, n)
WHERE platform = 'shopee' AND kind = 'reviews' AND n <= 50 AND comment <> ''
