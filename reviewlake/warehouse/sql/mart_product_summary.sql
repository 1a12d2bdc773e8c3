-- uses: sentiment_measures
SELECT name AS product_name, on_platform AS platform, measures.*, first_review_date,
       last_review_date, total_helpful_votes
FROM sentiment_measures
WHERE grain = 'name'
