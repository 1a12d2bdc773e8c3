-- Both raw tables in one schema.
SELECT ingest_seq, ingest_ts, brand, comment, flash_sale, formula, helpful_count,
       is_verified_purchase, item_id, platform, price, product_name, rating, review_time,
       reviewer_name, scraped_at, skin_type, time_delivery, total_like
FROM (
    SELECT * FROM shopee_raw
    UNION ALL BY NAME
    SELECT * REPLACE (
        if(regexp_full_match(item_id, '[0-9]{1,18}'), try_cast(item_id AS BIGINT), NULL) AS item_id
    )
    FROM lazada_raw
)
