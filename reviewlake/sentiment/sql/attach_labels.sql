-- uses: union_sources, parse_label_responses
SELECT platform, ingest_seq, rating, comment, request_id,
       coalesce(sentiment_label, 'neutral') AS sentiment_label,
       coalesce(label_status, 'unsent') AS label_status
FROM union_sources
LEFT JOIN (
    SELECT *
    FROM parse_label_responses NATURAL JOIN label_requests
    QUALIFY row_number() OVER (
        PARTITION BY platform, ingest_seq
        ORDER BY list_position(['ok', 'count_mismatch', 'error'], label_status),
                 sent_at DESC, request_id DESC, line_no DESC) = 1
) USING (platform, ingest_seq)
