-- uses: rows_with_latest
SELECT md5(item_id || '-' || coalesce(platform, '_dbt_utils_surrogate_key_null_')) AS product_key,
       item_id, platform, first(latest_brand) AS brand, first(latest_name) AS product_name,
       first(latest_skin_type) AS skin_type, first(latest_formula) AS formula,
       min(review_date) AS first_seen_date, max(review_date) AS last_seen_date
FROM rows_with_latest
GROUP BY item_id, platform
