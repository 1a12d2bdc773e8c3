-- Each product's first listing among the top ten of a search, and its last checkpoint.
-- uses: shopee_products_json, shopee_products_html, lazada_products
SELECT listing.*, search.platform, search.fetched_at,
       (SELECT max(fetched_at) FROM fetch_ledger AS ledger
        WHERE ledger.platform = search.platform AND ledger.item_id = listing.item_id
       ) AS last_fetched_at
FROM (
    FROM shopee_products_json
    UNION ALL BY NAME FROM shopee_products_html
    UNION ALL BY NAME FROM lazada_products
) AS listing
JOIN decoded_payloads AS search USING (payload_id)
WHERE pos < 10 AND listing.item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY platform, listing.item_id ORDER BY payload_id, pos) = 1
