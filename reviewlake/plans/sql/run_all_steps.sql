-- uses: rows_after_collecting
WITH loaded AS (
    SELECT *, regexp_extract_all(lower(comment), '[\pL\pM]+') AS terms
    FROM rows_after_collecting
    WHERE item_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND length(trim(comment, ' ')) > 3
    QUALIFY row_number() OVER (
        PARTITION BY platform, item_id, trim(reviewer_name, ' '), review_time
        ORDER BY ingest_ts, ingest_seq) = 1
),
balances AS (
    SELECT platform, ingest_seq,
           sum(CASE word.kind WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 END
               * if(previous.kind = 'negator', -1, 1)) AS balance
    FROM (SELECT *, generate_subscripts(terms, 1) AS n FROM loaded)
    JOIN sentiment_lexicon AS word ON word.term = terms[n]
    LEFT JOIN sentiment_lexicon AS previous ON previous.term = terms[n - 1]
    GROUP BY platform, ingest_seq
),
named AS (
    SELECT platform, rating, coalesce(sign(balance), 0) AS score,
           first_value(trim(product_name, ' ')) OVER (
               PARTITION BY platform, item_id
               ORDER BY review_time DESC NULLS FIRST, ingest_seq DESC) AS product_name
    FROM loaded LEFT JOIN balances USING (platform, ingest_seq)
)
SELECT product_name, platform, count(*) AS total_reviews,
       (sum(rating) * 1000 // count(*) + 5) // 10 / 100 AS avg_rating,
       sign(sum(score)) * ((abs(sum(score)) * 100000 // count(*) + 5) // 10) / 10000
           AS avg_sentiment,
       count(*) FILTER (score = 1) AS positive_count,
       count(*) FILTER (score = -1) AS negative_count,
       count(*) FILTER (score = 0) AS neutral_count,
       (positive_count * 100000 // count(*) + 5) // 10 / 100 AS positive_pct
FROM named
GROUP BY product_name, platform
