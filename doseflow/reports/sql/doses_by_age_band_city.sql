-- with placed_doses
-- with banded_patients
SELECT faixa_etaria, count(*) AS total_aplicacoes
FROM placed_doses JOIN banded_patients USING (paciente_fk)
WHERE municipio = 'BELO HORIZONTE'
GROUP BY 1
ORDER BY 2 DESC, 1
