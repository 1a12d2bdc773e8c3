-- uses: valid_rows, dim_product
SELECT md5(array_to_string(list_transform(
           [platform, item_id::VARCHAR, reviewer_name, review_time::VARCHAR],
           lambda part: coalesce(part, '_dbt_utils_surrogate_key_null_')), '-')) AS review_key,
       product_key, platform, item_id, rating, sentiment_score, sentiment_label, total_like,
       time_delivery, price, flash_sale, review_time, review_date, year_month, reviewer_name,
       comment
FROM valid_rows LEFT JOIN dim_product USING (platform, item_id)
