-- The staged rows within the staging lengths. The embedded database counts a character outside the
-- basic plane twice.
SELECT *
FROM staged_reviews
WHERE NOT coalesce(list_bool_or(list_transform(
    [(platform, 20), (brand, 200), (product_name, 500), (skin_type, 200), (formula, 500),
     (time_delivery, 200), (price, 50), (flash_sale, 10), (reviewer_name, 200),
     (sentiment_label, 20), (year_month, 7)],
    lambda text: length(regexp_replace(text[1], '[\x{10000}-\x{10FFFF}]', '..', 'g')) > text[2]
)), false)
