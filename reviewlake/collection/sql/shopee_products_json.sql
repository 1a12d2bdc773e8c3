-- uses: decoded_payloads
WITH searches AS (
    SELECT payload_id, brand, json_extract(document, '$.data.items[*]') AS nested,
           if(len(nested) > 0, nested, json_extract(document, '$.items[*]')) AS items
    FROM decoded_payloads
    WHERE platform = 'shopee' AND kind = 'search_json'
),
results AS (
    SELECT payload_id, (n - 1)::INT AS pos, brand,
           if(json_type(element, '$.item_basic') = 'OBJECT',
              json_extract(element, '$.item_basic'), element) AS item
    FROM searches, unnest(items) WITH ORDINALITY AS elements(element, n)
)
SELECT payload_id, pos, brand, item ->> 'itemid' AS item_id, item ->> 'shopid' AS shop_id,
       item ->> 'name' AS product_name
FROM results
