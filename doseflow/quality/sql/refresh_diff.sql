-- with fact_aplicacao
WITH pairs AS (
    SELECT id, before, after
    FROM (SELECT id, to_json(t) AS before FROM wh_aplicacao t)
    FULL JOIN (SELECT id, to_json(t) AS after FROM fact_aplicacao t) USING (id)
), compared AS (
    SELECT id,
           CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed'
           END AS outcome,
           [c FOR c IN json_keys(before) IF (before ->> c) IS DISTINCT FROM (after ->> c)] AS names
    FROM pairs
)
SELECT id, outcome,
       CASE WHEN outcome = 'changed' THEN array_to_string(list_sort(names), ',') END
           AS changed_columns
FROM compared
WHERE outcome <> 'changed' OR len(names) > 0
