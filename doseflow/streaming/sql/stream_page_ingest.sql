-- with page_kinds
-- with page_elements
SELECT run_id, page,
       CASE WHEN kind = 'good' THEN 'landed' ELSE 'quarantined' END AS outcome,
       count(pos) AS records,
       count(DISTINCT element ->> 'codigo_documento') AS documents
FROM page_kinds LEFT JOIN page_elements USING (run_id, page)
GROUP BY ALL
