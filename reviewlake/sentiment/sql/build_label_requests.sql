-- uses: cleaned_rows
SELECT platform, arrival_date, n // 50 + 1 AS batch_no, list(ingest_seq ORDER BY n) AS ingest_seqs,
       'Answer positive, negative or neutral for each review, one per line.' || string_agg(
           chr(10) || (n % 50 + 1) || '. ' || regexp_replace(comment, '[\r\n]+', ' ', 'g'),
           '' ORDER BY n) AS prompt
FROM (
    SELECT *, ingest_ts::DATE AS arrival_date,
           row_number() OVER (PARTITION BY platform, ingest_ts::DATE ORDER BY ingest_seq) - 1 AS n
    FROM cleaned_rows
    WHERE good
)
GROUP BY platform, arrival_date, n // 50
