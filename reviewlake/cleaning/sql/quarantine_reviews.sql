-- uses: best_copies
SELECT platform, ingest_seq, item_id, reviewer_name, review_time, rating, comment, reasons
FROM best_copies
WHERE NOT good
