-- uses: valid_rows
WITH polar AS (
    SELECT coalesce(brand, 'unknown') AS brand, sentiment_label = 'negative' AS negative,
           list_distinct(regexp_extract_all(nfc_normalize(lower(comment)), '[\pL\pM]+')) AS terms
    FROM valid_rows
    WHERE sentiment_label IN ('negative', 'positive')
),
brands AS (
    SELECT brand, count(*) FILTER (negative) AS n, count(*) FILTER (NOT negative) AS p
    FROM polar
    GROUP BY brand
),
counted AS (
    SELECT brand, term, count(*) FILTER (negative) AS negative_reviews,
           count(*) FILTER (NOT negative) AS positive_reviews
    FROM (SELECT brand, negative, unnest(terms) AS term FROM polar)
    GROUP BY ALL
),
lifted AS (
    SELECT counted.*, (negative_reviews + 1) * (p + 2) / ((positive_reviews + 1) * (n + 2)) AS lift
    FROM counted JOIN brands USING (brand)
    WHERE negative_reviews >= 3
)
SELECT brand,
       (row_number() OVER (PARTITION BY brand ORDER BY lift DESC, negative_reviews DESC, term))::INT
           AS place,
       * EXCLUDE (brand)
FROM lifted
QUALIFY place <= 20
