-- What the embedded database holds of the staged rows.
-- uses: fitting_rows
SELECT * EXCLUDE (ingest_seq, ingest_ts)
         REPLACE (if(isfinite(sentiment_score), sentiment_score + 0, NULL) AS sentiment_score)
FROM fitting_rows
