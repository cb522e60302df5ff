-- with page_prefix
SELECT run_id, page, records,
       (sum(records) OVER (PARTITION BY run_id ORDER BY page))::BIGINT AS total
FROM page_prefix
