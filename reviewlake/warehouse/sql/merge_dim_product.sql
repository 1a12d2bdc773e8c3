-- uses: cleaned_rows, product_rows, dim_product
WITH rebuilt AS (
    SELECT platform, item_id, brand, trim(product_name, ' ') AS product_name, skin_type, formula,
           min(review_date) OVER product AS first_seen_date,
           max(review_date) OVER product AS last_seen_date
    FROM (
        SELECT *, true AS incoming FROM cleaned_rows WHERE good
        UNION ALL BY NAME
        SELECT *, false AS incoming FROM product_rows
    )
    WINDOW product AS (PARTITION BY platform, item_id)
    QUALIFY row_number() OVER (
        product ORDER BY review_time DESC NULLS FIRST, ingest_seq DESC, incoming DESC) = 1
)
SELECT rebuilt.*,
       CASE
           WHEN stored.product_key IS NULL THEN 'inserted'
           WHEN (platform, item_id) IN (
               SELECT (platform, item_id)
               FROM (
                   FROM rebuilt
                   EXCEPT
                   SELECT platform, item_id, * EXCLUDE (product_key, platform, item_id)
                   FROM dim_product
               )
           ) THEN 'updated'
           ELSE 'unchanged'
       END AS action
FROM rebuilt LEFT JOIN dim_product AS stored USING (platform, item_id)
