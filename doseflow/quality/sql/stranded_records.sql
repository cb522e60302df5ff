-- with page_kinds
-- with run_stops
-- with page_prefix
SELECT run_id, outcome, stop, count(*) AS pages, sum(len(elements))::BIGINT AS records
FROM page_kinds
JOIN run_stops USING (run_id)
ANTI JOIN (SELECT run_id, page FROM page_prefix WHERE outcome <> 'failed') USING (run_id, page)
WHERE kind = 'good' AND page >= 0
GROUP BY ALL
