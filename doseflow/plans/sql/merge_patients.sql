-- with conform_types
WITH versions AS (SELECT * FROM conform_types UNION ALL BY NAME SELECT * FROM wh_paciente),
merged AS (
    SELECT id, any_value(COLUMNS(* EXCLUDE (id, ord)) ORDER BY ord DESC NULLS LAST)
    FROM versions
    WHERE id IS NOT NULL
    GROUP BY id
), different AS (SELECT * FROM merged EXCEPT SELECT * FROM wh_paciente)
SELECT *,
       CASE
           WHEN id NOT IN (SELECT id FROM wh_paciente) THEN 'inserted'
           WHEN id IN (SELECT id FROM different) THEN 'updated'
           ELSE 'unchanged'
       END AS outcome
FROM merged
