SELECT sent.request_id, sent_at, response_id,
       (epoch_us(received_at) - epoch_us(sent_at)) // 1000 AS latency_ms,
       response_id IS NULL AS timed_out
FROM label_requests AS sent
LEFT JOIN label_responses AS received
    ON sent.request_id = received.request_id
    AND response IS NOT NULL
    AND received_at BETWEEN sent_at AND sent_at + INTERVAL 5 MINUTE
WHERE line_no = 1
QUALIFY row_number() OVER (PARTITION BY sent.request_id ORDER BY received_at, response_id) = 1
