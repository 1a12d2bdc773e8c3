-- uses: valid_rows
SELECT * EXCLUDE (ingest_seq, ingest_ts, points) FROM valid_rows
