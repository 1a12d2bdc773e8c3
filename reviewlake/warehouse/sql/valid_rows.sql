-- Trimmed staged rows with a usable rating and comment; points is the score in ten-thousandths.
SELECT * REPLACE (
           trim(product_name, ' ') AS product_name,
           trim(comment, ' ') AS comment,
           trim(reviewer_name, ' ') AS reviewer_name),
       (try_cast(sentiment_score::VARCHAR AS DECIMAL(28, 4)) * 10000)::HUGEINT AS points
FROM staged_reviews
WHERE rating BETWEEN 1 AND 5 AND length(trim(comment, ' ')) > 3
