-- uses: review_fetches
SELECT platform, date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetches,
       count(DISTINCT item_id) AS products,
       count(*) FILTER (document IS NULL) AS undecodable,
       count(*) FILTER (document IS NOT NULL AND returned = 0) AS without_reviews,
       sum(returned)::BIGINT AS reviews_returned, sum(kept)::BIGINT AS reviews_kept
FROM (
    SELECT *, coalesce(json_array_length(
        document, if(platform = 'shopee', '$.data.ratings', '$.model.items')), 0) AS returned
    FROM review_fetches
)
GROUP BY ALL
