-- with ingest_counts
SELECT *, CASE WHEN page < 2 THEN 1 ELSE 2 END AS attempt FROM ingest_counts
