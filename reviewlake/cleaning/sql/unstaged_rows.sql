-- The cleaned rows whose review is in no staged row.
-- uses: cleaned_rows
SELECT *
FROM cleaned_rows AS incoming
ANTI JOIN staged_reviews AS staged
    ON incoming.platform IS NOT DISTINCT FROM staged.platform
    AND incoming.item_id IS NOT DISTINCT FROM staged.item_id
    AND incoming.reviewer_name IS NOT DISTINCT FROM trim(staged.reviewer_name, ' ')
    AND incoming.review_time IS NOT DISTINCT FROM staged.review_time
