-- How many records have each value, null included, in each field.
SELECT field, value, count(*) AS n
FROM dose_feed UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (ord, received_at))))
GROUP BY ALL
UNION ALL
SELECT column_name, NULL, 0 FROM (DESCRIBE SELECT * EXCLUDE (ord, received_at) FROM dose_feed)
