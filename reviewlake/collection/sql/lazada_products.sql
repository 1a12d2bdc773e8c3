-- uses: decoded_payloads
WITH pages AS (
    SELECT payload_id, brand,
           regexp_extract_all(body, '"itemId"[\s\pZ]*:[\s\pZ]*"([0-9]+)"', 1) AS items,
           regexp_extract_all(body, '"name"[\s\pZ]*:[\s\pZ]*"([^"]+)"', 1) AS titles
    FROM decoded_payloads
    WHERE platform = 'lazada' AND kind IN ('search_json', 'search_html')
)
SELECT payload_id, (n - 1)::INT AS pos, brand, item_id, titles[n] AS product_name,
       len(items) <> len(titles) AS counts_differ
FROM pages, unnest(items) WITH ORDINALITY AS results(item_id, n)
WHERE n <= len(titles)
