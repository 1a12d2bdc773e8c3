-- Rows of products, with the first amount in their price.
-- uses: product_rows
SELECT *, if(length(digits) <= 12, try_cast(digits AS BIGINT), NULL) AS amount
FROM (
    SELECT *, translate(regexp_extract(price, '[0-9]+([.,][0-9]+)*'), '.,', '') AS digits
    FROM product_rows
)
