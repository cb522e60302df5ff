-- with placed_doses
-- with banded_patients
SELECT *, count(*) AS total
FROM (
    SELECT municipio, 'age_band' AS report, faixa_etaria AS label
    FROM placed_doses JOIN banded_patients USING (paciente_fk)
    UNION ALL
    SELECT municipio, 'weekday', dia_semana FROM placed_doses
)
WHERE municipio IS NOT NULL
GROUP BY ALL
