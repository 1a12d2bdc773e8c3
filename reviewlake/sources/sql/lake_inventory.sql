-- uses: data_files
SELECT grouping(zone) = 1 AS is_total, zone, count(*) AS file_count,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes, max(modified_at) AS last_modified
FROM (SELECT *, if(len(pieces) > 1, pieces[1], '(root)') AS zone FROM data_files)
GROUP BY ROLLUP (zone)
