-- uses: answer_lines
WITH sent AS (
    SELECT request_id, min(sent_at) AS started, count(*) AS size,
           lag(min(sent_at)) OVER (ORDER BY min(sent_at), request_id) AS previous,
           request_id IN (SELECT request_id FROM label_responses) AS responded
    FROM label_requests
    GROUP BY request_id
)
SELECT started::DATE AS sent_date, count(*) AS calls, sum(size)::BIGINT AS comments,
       count(*) FILTER (NOT responded) AS unanswered,
       count(*) FILTER (responded AND lines IS NULL) AS failed,
       count(*) FILTER (len(lines) <> size) AS mismatched,
       count(*) FILTER (started < previous + INTERVAL 4100 MILLISECOND) AS too_soon,
       count(*) > 1500 AS over_quota
FROM sent LEFT JOIN answer_lines USING (request_id)
GROUP BY ALL
