-- The non-blank lines of each request's latest answer.
SELECT request_id,
       list_filter(regexp_split_to_array(lower(response), '\r\n|\r|\n'),
                   lambda line: regexp_matches(line, '[^\t-\r\x1c-\x1f\x85\pZ]')) AS lines
FROM label_responses
WHERE response IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at DESC, response_id DESC) = 1
