-- Raw rows, trimmed and dated, with the quality rules that they break.
-- uses: union_sources
SELECT *, reasons IS NULL AS good
FROM (
    SELECT * REPLACE (trim(comment, ' ') AS comment, trim(reviewer_name, ' ') AS reviewer_name),
           review_time::DATE AS review_date,
           strftime(review_time, '%Y-%m') AS year_month,
           nullif(concat_ws(',',
               if(item_id IS NOT NULL, NULL, 'missing_item'),
               if(rating BETWEEN 1 AND 5, NULL, 'bad_rating'),
               if(length(trim(comment, ' ')) > 3, NULL, 'short_comment')), '') AS reasons
    FROM union_sources
)
