-- uses: cleaned_rows, answer_lines
SELECT platform, ingest_seq, n // 50 + 1 AS call_no, (n % 50 + 1)::INT AS line_no,
       (n // 50 // 1500 + 1)::INT AS day_no, n // 50 % 1500 * 4100 AS start_offset_ms
FROM (
    SELECT *, row_number() OVER (ORDER BY ingest_ts, ingest_seq, platform) - 1 AS n
    FROM cleaned_rows
    ANTI JOIN (FROM label_requests JOIN answer_lines USING (request_id))
        USING (platform, ingest_seq)
    WHERE good
)
