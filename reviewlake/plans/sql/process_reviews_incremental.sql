-- uses: unstaged_rows, score_sentiment_lexicon
SELECT platform, ingest_seq, item_id, reviewer_name, review_time, rating::SMALLINT AS rating,
       comment, year_month, sign(positive_hits - negative_hits)::DOUBLE AS sentiment_score,
       sentiment_label
FROM unstaged_rows JOIN score_sentiment_lexicon USING (platform, ingest_seq)
WHERE good AND ingest_ts::DATE = (SELECT max(ingest_ts)::DATE FROM union_sources)
QUALIFY row_number() OVER (
    PARTITION BY platform, item_id, reviewer_name, review_time ORDER BY ingest_ts, ingest_seq) = 1
