-- uses: decoded_payloads
SELECT payload_id, platform, kind, fetched_at,
       CASE
           WHEN regexp_full_match(coalesce(body, ''), '[\t-\r\x1c-\x1f\x85\pZ]*') THEN 'empty_body'
           WHEN (kind = 'reviews' OR (platform = 'shopee' AND kind = 'search_json'))
               AND document IS NULL THEN 'not_json'
           WHEN kind = 'reviews' AND item_id IS NULL THEN 'no_item'
       END AS reason,
       length(body)::INT AS body_length
FROM decoded_payloads
WHERE reason IS NOT NULL
