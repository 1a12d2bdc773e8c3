-- uses: best_copies
SELECT platform, ingest_seq, item_id, reviewer_name, review_time, rating, comment, review_date,
       year_month, copies
FROM best_copies
