-- The valid rows whose delivery estimate has a number of days.
-- uses: valid_rows
SELECT *, try_cast(last_number AS INT) AS delivery_days
FROM (SELECT *, regexp_extract_all(time_delivery, '[0-9]+')[-1] AS last_number FROM valid_rows)
WHERE length(last_number) <= 9
