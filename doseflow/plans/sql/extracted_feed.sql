-- with unnest_pages
-- with page_prefix
-- The feed that extraction gives: the kept records of the runs that did not fail.
SELECT row_number() OVER (ORDER BY run_id, page, pos) AS ord, unnest_pages.*
FROM unnest_pages JOIN page_prefix USING (run_id, page)
WHERE outcome <> 'failed'
