-- uses: decoded_payloads
SELECT payload_id, (n - 1)::INT AS pos, item_id,
       try_cast(regexp_extract(coalesce(element ->> 'rating', '0'), '^ *([+-]?[0-9]+) *$', 1)
                AS INT) AS rating,
       regexp_replace(element ->> 'reviewContent',
                      '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS comment,
       coalesce(element ->> 'buyerName', 'anon') AS reviewer_name,
       0 AS helpful_count, fetched_at AS review_time, true AS is_verified_purchase,
       fetched_at AS scraped_at
FROM decoded_payloads,
     unnest(json_extract(document, '$.model.items[*]')) WITH ORDINALITY AS elements(element, n)
WHERE platform = 'lazada' AND kind = 'reviews' AND n <= 50 AND comment <> ''
