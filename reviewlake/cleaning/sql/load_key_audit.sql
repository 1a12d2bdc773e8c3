SELECT platform, item_id, reviewer_name, review_time,
       md5(concat(platform, item_id, reviewer_name, review_time)) AS load_key,
       md5(platform || item_id || reviewer_name || review_time) AS database_key,
       count(*) AS row_count,
       count(*) OVER (PARTITION BY concat(platform, item_id, reviewer_name, review_time)) AS sharing
FROM staged_reviews
GROUP BY platform, item_id, reviewer_name, review_time
