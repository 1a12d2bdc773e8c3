-- Valid rows that have an item, each beside the attributes of that item's latest review.
-- uses: valid_rows
SELECT *,
       first_value(brand) OVER latest_first AS latest_brand,
       first_value(product_name) OVER latest_first AS latest_name,
       first_value(skin_type) OVER latest_first AS latest_skin_type,
       first_value(formula) OVER latest_first AS latest_formula
FROM valid_rows
WHERE item_id IS NOT NULL
WINDOW latest_first AS (
    PARTITION BY platform, item_id ORDER BY review_time DESC NULLS FIRST, ingest_seq DESC)
