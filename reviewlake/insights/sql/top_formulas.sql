-- uses: product_rows
SELECT (row_number() OVER (ORDER BY positive_pct DESC, total_reviews DESC, formula))::INT AS place,
       formula, total_reviews, positive_pct
FROM (
    SELECT trim(latest_formula, ' ') AS formula, count(*) AS total_reviews,
           100 * count(*) FILTER (sentiment_label = 'positive') / count(*) AS positive_pct
    FROM product_rows
    GROUP BY 1
)
WHERE formula <> '' AND total_reviews >= 5
QUALIFY place <= 10
