-- uses: process_reviews_full, unstaged_rows
WITH sides AS (
    SELECT 'full' AS side, * FROM process_reviews_full
    UNION ALL BY NAME
    SELECT 'incremental' AS side, * FROM staged_reviews
    UNION ALL BY NAME
    SELECT 'incremental' AS side, *
    FROM process_reviews_full SEMI JOIN unstaged_rows USING (platform, ingest_seq)
),
firsts AS (
    SELECT *, (platform, item_id, trim(reviewer_name, ' '), review_time) AS review,
           count(*) OVER (PARTITION BY side, review) AS copies
    FROM sides
    QUALIFY row_number() OVER (PARTITION BY side, review ORDER BY ingest_ts, ingest_seq) = 1
),
paired AS (
    SELECT coalesce(f.review, i.review) AS review, coalesce(f.copies, 0) AS full_rows,
           coalesce(i.copies, 0) AS incremental_rows, f.ingest_seq AS full_seq,
           i.ingest_seq AS incremental_seq,
           concat_ws(',',
               if(f.brand IS DISTINCT FROM i.brand, 'brand', NULL),
               if(f.comment IS DISTINCT FROM i.comment, 'comment', NULL),
               if(f.flash_sale IS DISTINCT FROM i.flash_sale, 'flash_sale', NULL),
               if(f.formula IS DISTINCT FROM i.formula, 'formula', NULL),
               if(f.price IS DISTINCT FROM i.price, 'price', NULL),
               if(f.product_name IS DISTINCT FROM i.product_name, 'product_name', NULL),
               if(f.rating IS DISTINCT FROM i.rating, 'rating', NULL),
               if(f.review_date IS DISTINCT FROM i.review_date, 'review_date', NULL),
               if(f.sentiment_label IS DISTINCT FROM i.sentiment_label, 'sentiment_label', NULL),
               if(f.sentiment_score IS DISTINCT FROM i.sentiment_score, 'sentiment_score', NULL),
               if(f.skin_type IS DISTINCT FROM i.skin_type, 'skin_type', NULL),
               if(f.time_delivery IS DISTINCT FROM i.time_delivery, 'time_delivery', NULL),
               if(f.total_like IS DISTINCT FROM i.total_like, 'total_like', NULL),
               if(f.year_month IS DISTINCT FROM i.year_month, 'year_month', NULL)) AS names
    FROM (FROM firsts WHERE side = 'full') AS f
    FULL JOIN (FROM firsts WHERE side = 'incremental') AS i ON f.review IS NOT DISTINCT FROM i.review
)
SELECT review[1] AS platform, review[2] AS item_id, review[3] AS reviewer_name,
       review[4] AS review_time,
       CASE
           WHEN incremental_rows = 0 THEN 'only_full'
           WHEN full_rows = 0 THEN 'only_incremental'
           WHEN names <> '' THEN 'changed'
           WHEN full_rows + incremental_rows > 2 THEN 'repeated'
       END AS difference,
       if(difference = 'changed', names, NULL) AS changed_columns,
       full_rows, incremental_rows, full_seq, incremental_seq
FROM paired
WHERE difference IS NOT NULL
