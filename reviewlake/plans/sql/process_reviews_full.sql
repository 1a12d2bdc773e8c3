-- uses: best_copies, score_sentiment_lexicon
SELECT ingest_seq, platform, brand, item_id, product_name, skin_type, total_like, formula,
       time_delivery, price, flash_sale, rating::SMALLINT AS rating, comment, reviewer_name,
       review_time, sign(positive_hits - negative_hits)::DOUBLE AS sentiment_score,
       sentiment_label, review_date, year_month
FROM best_copies JOIN score_sentiment_lexicon USING (platform, ingest_seq)
WHERE good
