-- with drop_null_keys
SELECT DISTINCT ON (id) * FROM drop_null_keys ORDER BY ord
