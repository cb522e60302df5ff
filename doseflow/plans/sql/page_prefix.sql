-- with page_kinds
-- with run_stops
SELECT run_id, page, len(elements) AS records, outcome
FROM page_kinds JOIN run_stops USING (run_id)
WHERE page >= 0 AND page < stop
