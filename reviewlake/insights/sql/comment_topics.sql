-- The topics that each negative comment mentions. A phrase is looked for at every position.
-- uses: valid_rows
WITH comments AS (
    SELECT DISTINCT comment, ' ' || nfc_normalize(lower(comment)) || ' ' AS text
    FROM valid_rows
    WHERE sentiment_label = 'negative'
),
positions AS (
    SELECT *, unnest(range(2, length(text))) AS start
    FROM comments
    JOIN (SELECT nfc_normalize(lower(keyword)) AS phrase, topic FROM topic_keywords)
        ON contains(text, phrase)
)
SELECT DISTINCT comment, topic
FROM positions
WHERE substr(text, start, length(phrase)) = phrase
    AND NOT regexp_matches(text[start - 1] || text[start + length(phrase)], '\pL')
