-- uses: sentiment_measures
SELECT day AS report_date, on_platform AS platform, item AS item_id, measures.*, last_changed_on
FROM sentiment_measures
WHERE grain = 'item and day'
