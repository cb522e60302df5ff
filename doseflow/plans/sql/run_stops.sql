-- with page_kinds
-- Each run's stop: its unbroken row of good pages from 0 is as long as the stop's number.
WITH unbroken AS (
    SELECT run_id FROM page_kinds
    WHERE kind = 'good' AND page >= 0
    QUALIFY page = row_number() OVER (PARTITION BY run_id ORDER BY page) - 1
), runs AS (
    SELECT run_id, (SELECT count(*) FROM unbroken WHERE unbroken.run_id = run.run_id) AS stop
    FROM (SELECT DISTINCT run_id FROM api_pages) run
)
SELECT runs.run_id, stop, coalesce(kind, 'end') AS outcome
FROM runs LEFT JOIN page_kinds ON page_kinds.run_id = runs.run_id AND page = stop
