-- uses: product_rows
WITH marked AS (
    SELECT *, product_name IS DISTINCT FROM lag(product_name) OVER (
        PARTITION BY platform, item_id ORDER BY ingest_ts, ingest_seq) AS renamed
    FROM product_rows
    WHERE product_name IS NOT NULL
),
numbered AS (
    SELECT *, (count(*) FILTER (renamed) OVER (
        PARTITION BY platform, item_id ORDER BY ingest_ts, ingest_seq))::INT AS version_no
    FROM marked
)
SELECT platform, item_id, version_no, product_name, min(ingest_ts) AS valid_from,
       lead(min(ingest_ts)) OVER (PARTITION BY platform, item_id ORDER BY version_no) AS valid_to,
       count(*) AS review_count
FROM numbered
GROUP BY platform, item_id, version_no, product_name
