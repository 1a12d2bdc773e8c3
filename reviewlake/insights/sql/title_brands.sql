-- The brand that each title names.
-- uses: valid_rows
SELECT product_name AS title, brand AS title_brand
FROM (SELECT DISTINCT product_name FROM valid_rows)
JOIN target_brands ON contains(nfc_normalize(lower(product_name)), nfc_normalize(lower(brand)))
QUALIFY row_number() OVER (
    PARTITION BY product_name ORDER BY length(nfc_normalize(brand)) DESC, search_order, brand) = 1
