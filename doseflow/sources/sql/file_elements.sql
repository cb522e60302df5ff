-- with readable_files
-- The records of all readable snapshot files, as JSON.
SELECT file_id, (generate_subscripts(elements, 1) - 1)::INT AS pos, unnest(elements) AS element
FROM readable_files
