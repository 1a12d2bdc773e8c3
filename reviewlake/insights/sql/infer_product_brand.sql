-- uses: product_rows, title_brands
SELECT DISTINCT platform, item_id, latest_brand AS stored_brand, title_brand,
       coalesce(latest_brand, title_brand, 'unknown') AS brand,
       coalesce(latest_brand <> title_brand, false) AS conflict
FROM product_rows LEFT JOIN title_brands ON latest_name = title
