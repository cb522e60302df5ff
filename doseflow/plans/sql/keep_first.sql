SELECT * FROM dose_feed
WHERE codigo_documento IS NOT NULL
  AND ord IN (SELECT min(ord) FROM dose_feed GROUP BY codigo_documento)
