-- uses: valid_rows
SELECT DISTINCT ingest_seq, check_name, bad_value, copies
FROM (
    SELECT *, count(*) OVER (PARTITION BY platform, item_id, reviewer_name, review_time) AS sharing
    FROM valid_rows
),
LATERAL (VALUES
    ('platform_not_null', platform IS NULL, NULL, NULL),
    ('platform_accepted', platform NOT IN ('shopee', 'lazada'), platform, NULL),
    ('label_accepted', sentiment_label NOT IN ('positive', 'negative', 'neutral'),
        sentiment_label, NULL),
    ('product_key_not_null', platform IS NULL OR item_id IS NULL, NULL, NULL),
    ('review_key_unique', sharing > 1, NULL, sharing),
    ('report_date_not_null', review_date IS NULL AND platform IS NOT NULL AND item_id IS NOT NULL,
        NULL, NULL)
) AS checks(check_name, fails, bad_value, copies)
WHERE fails
