-- uses: union_sources, product_rows
SELECT platform, item_id, count(*) AS orphan_rows, min(ingest_ts) AS first_arrival,
       item_id IN (SELECT item_id FROM product_rows) AS on_other_platform
FROM union_sources ANTI JOIN product_rows USING (platform, item_id)
WHERE item_id IS NOT NULL
GROUP BY platform, item_id
