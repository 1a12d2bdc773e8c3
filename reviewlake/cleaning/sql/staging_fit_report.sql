-- uses: union_sources
SELECT platform, column_name, max_allowed, count(*) AS row_count,
       count(*) FILTER (text IS NULL) AS null_count,
       count(*) FILTER (text = '') AS empty_count,
       count(*) FILTER (length(text) > max_allowed) AS too_long,
       max(length(text))::INT AS max_length
FROM union_sources,
LATERAL (VALUES
    ('platform', 20, platform), ('brand', 200, brand), ('product_name', 500, product_name),
    ('skin_type', 200, skin_type), ('formula', 500, formula),
    ('time_delivery', 200, time_delivery), ('price', 50, price), ('flash_sale', 10, flash_sale),
    ('reviewer_name', 200, reviewer_name)
) AS cells(column_name, max_allowed, text)
GROUP BY ALL
