-- with drop_null_keys
WITH latest AS (SELECT DISTINCT ON (id) * EXCLUDE (ord) FROM drop_null_keys ORDER BY ord DESC),
different AS (SELECT * FROM latest EXCEPT SELECT * FROM wh_aplicacao)
SELECT *,
       CASE WHEN id IN (SELECT id FROM wh_aplicacao) THEN 'updated' ELSE 'inserted' END AS outcome
FROM different
UNION ALL
SELECT *, 'unchanged' FROM wh_aplicacao ANTI JOIN different USING (id)
