-- with drop_null_keys
SELECT DISTINCT ON (id) * EXCLUDE (ord) FROM drop_null_keys ORDER BY ord
