-- uses: decoded_payloads
WITH pages AS (
    SELECT payload_id, brand,
           regexp_extract_all(body, '"itemid":([0-9]+)', 1) AS items,
           regexp_extract_all(body, '"shopid":([0-9]+)', 1) AS shops
    FROM decoded_payloads
    WHERE platform = 'shopee' AND kind = 'search_html'
)
SELECT payload_id, (n - 1)::INT AS pos, brand, item_id, shops[n] AS shop_id,
       brand || ' Product ' || item_id AS product_name, len(items) <> len(shops) AS counts_differ
FROM pages, unnest(items) WITH ORDINALITY AS results(item_id, n)
WHERE n <= len(shops)
