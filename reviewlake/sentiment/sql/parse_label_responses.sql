-- uses: answer_lines
SELECT request_id, line_no, platform, ingest_seq,
       CASE
           WHEN line_no > 0 AND contains(lines[line_no], 'positive') THEN 'positive'
           WHEN line_no > 0 AND contains(lines[line_no], 'negative') THEN 'negative'
           ELSE 'neutral'
       END AS sentiment_label,
       CASE
           WHEN lines IS NULL THEN 'error'
           WHEN len(lines) <> count(*) OVER (PARTITION BY request_id) THEN 'count_mismatch'
           ELSE 'ok'
       END AS label_status
FROM label_requests LEFT JOIN answer_lines USING (request_id)
