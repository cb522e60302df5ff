-- with page_kinds
-- The records of all good pages, as JSON.
SELECT run_id, page, (generate_subscripts(elements, 1) - 1)::INT AS pos, unnest(elements) AS element
FROM page_kinds
WHERE kind = 'good'
