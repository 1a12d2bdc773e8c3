-- uses: union_sources
WITH tokens AS (
    SELECT platform, ingest_seq, unnest(terms) AS term, generate_subscripts(terms, 1) AS n
    FROM (SELECT *, regexp_extract_all(lower(comment), '[\pL\pM]+') AS terms FROM union_sources)
),
signed AS (
    SELECT platform, ingest_seq,
           CASE kind WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 END
           * if(lag(kind) OVER (PARTITION BY platform, ingest_seq ORDER BY n) = 'negator', -1, 1)
           AS polarity
    FROM tokens LEFT JOIN sentiment_lexicon USING (term)
),
hits AS (
    SELECT platform, ingest_seq, count(*) FILTER (polarity = 1) AS p,
           count(*) FILTER (polarity = -1) AS n
    FROM union_sources LEFT JOIN signed USING (platform, ingest_seq)
    GROUP BY ALL
)
SELECT platform, ingest_seq, p::INT AS positive_hits, n::INT AS negative_hits,
       if(p = n, 0, sign(p - n) * ((abs(p - n) * 100000 // nullif(p + n, 0) + 5) // 10)) / 10000
           AS sentiment_score,
       CASE WHEN p > n THEN 'positive' WHEN p < n THEN 'negative' ELSE 'neutral' END
           AS sentiment_label
FROM hits
