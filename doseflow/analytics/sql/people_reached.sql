-- with banded_patients
SELECT residencia_fk AS municipio_fk, faixa_etaria, nome,
       count(DISTINCT paciente_fk) AS patients,
       count(*) AS doses,
       count(*) / count(DISTINCT paciente_fk) AS doses_per_patient
FROM wh_aplicacao
JOIN banded_patients USING (paciente_fk)
LEFT JOIN wh_municipio ON codigo = residencia_fk
GROUP BY ALL
