-- uses: cleaned_rows, valid_rows
WITH versions AS (
    SELECT *, {'rating': rating, 'comment': comment, 'likes': total_like, 'price': price} AS content
    FROM (
        SELECT *, true AS incoming FROM cleaned_rows WHERE good
        UNION ALL BY NAME
        SELECT *, false AS incoming FROM valid_rows WHERE item_id IS NOT NULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY incoming, platform, item_id, reviewer_name, review_time
        ORDER BY ingest_ts DESC, ingest_seq DESC) = 1
),
paired AS (
    SELECT platform, item_id, reviewer_name, review_time,
           first(content) FILTER (NOT incoming) AS stored,
           first(content) FILTER (incoming) AS arrived,
           CASE
               WHEN bool_and(incoming) THEN 'inserted'
               WHEN max(ingest_ts) FILTER (incoming) > max(ingest_ts) FILTER (NOT incoming)
                   AND stored IS DISTINCT FROM arrived THEN 'updated'
               ELSE 'unchanged'
           END AS action,
           if(action = 'unchanged', stored, arrived) AS kept
    FROM versions
    GROUP BY platform, item_id, reviewer_name, review_time
)
SELECT platform, item_id, reviewer_name, review_time, kept.rating::SMALLINT AS rating,
       kept.comment, kept.likes AS total_like, kept.price, action
FROM paired
