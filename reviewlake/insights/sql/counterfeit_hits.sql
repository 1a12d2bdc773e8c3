-- The negative reviews that call their product fake.
-- uses: product_rows
SELECT *
FROM product_rows
WHERE sentiment_label = 'negative'
    AND regexp_matches(nfc_normalize(lower(comment)), '(^|\PL)(fake|hàng giả)(\PL|$)')
