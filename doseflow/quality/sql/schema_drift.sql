-- with page_elements
SELECT run_keys.key AS field,
       CASE
           WHEN type = 'VARCHAR' THEN 'string'
           WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           ELSE lower(type)
       END AS json_type,
       count(*) AS records,
       count(DISTINCT run_id) AS runs,
       run_keys.key IN (
           SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (ord, received_at) FROM dose_feed)
       ) AS declared
FROM (SELECT run_id, entry.key, entry.type FROM page_elements, json_each(element) entry) run_keys
GROUP BY 1, 2
