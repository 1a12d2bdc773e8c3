-- uses: best_copies
SELECT platform, sum(copies)::BIGINT AS rows_read, count(*) FILTER (good) AS accepted,
       count(*) FILTER (NOT good) AS rejected
FROM best_copies
GROUP BY platform
