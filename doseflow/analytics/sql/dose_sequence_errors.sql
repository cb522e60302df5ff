-- with dated_doses
WITH earliest AS (
    SELECT paciente_fk, vacina_fk, dose_fk, min(dia) AS dia
    FROM dated_doses
    WHERE paciente_fk IS NOT NULL AND vacina_fk IS NOT NULL
    GROUP BY ALL
)
SELECT paciente_fk, vacina_fk, one.dia AS first_dose, two.dia AS second_dose,
       CASE
           WHEN one.dose_fk IS NULL THEN 'no_first_dose'
           WHEN two.dia < one.dia THEN 'second_before_first'
           WHEN two.dia < one.dia + 14 THEN 'too_soon'
       END AS problem
FROM (SELECT * FROM earliest WHERE dose_fk = '2') two
LEFT JOIN (SELECT * FROM earliest WHERE dose_fk = '1') one USING (paciente_fk, vacina_fk)
WHERE problem IS NOT NULL
