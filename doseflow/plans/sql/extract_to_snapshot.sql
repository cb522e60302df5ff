-- with run_stops
-- with page_prefix
SELECT run_id, run.outcome, stop AS pages,
       coalesce(sum(kept.records), 0)::BIGINT AS records,
       CASE WHEN run.outcome <> 'failed' THEN coalesce(sum(kept.records), 0) END::BIGINT AS saved
FROM run_stops run LEFT JOIN page_prefix kept USING (run_id)
GROUP BY run_id, run.outcome, stop
