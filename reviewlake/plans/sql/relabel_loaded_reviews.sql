-- uses: best_copies, attach_labels
SELECT platform, ingest_seq, year_month,
       CASE sentiment_label WHEN 'positive' THEN 1e0 WHEN 'negative' THEN -1e0 ELSE 0e0 END
           AS sentiment_score,
       sentiment_label
FROM best_copies JOIN attach_labels USING (platform, ingest_seq)
WHERE good
