-- uses: unstaged_rows
SELECT platform, ingest_seq, item_id, reviewer_name, review_time,
       md5(array_to_string(list_transform(
           [platform, item_id::VARCHAR, reviewer_name, review_time::VARCHAR],
           lambda part: coalesce(part, '_dbt_utils_surrogate_key_null_')), '-')) AS review_key
FROM unstaged_rows
