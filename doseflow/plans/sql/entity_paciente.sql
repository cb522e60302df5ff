-- with conform_types
SELECT DISTINCT ON (id) * EXCLUDE (ord) FROM conform_types WHERE id IS NOT NULL ORDER BY ord
