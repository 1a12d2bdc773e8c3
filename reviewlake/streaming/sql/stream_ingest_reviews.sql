-- uses: cleaned_rows
SELECT platform, ingest_seq, item_id, reviewer_name, review_time, rating, comment, year_month,
       if(good, 'accepted', 'quarantine') AS destination, reasons
FROM cleaned_rows
