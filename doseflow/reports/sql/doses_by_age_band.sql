-- with banded_patients
SELECT faixa_etaria, count(*) AS total_aplicacoes
FROM wh_aplicacao JOIN banded_patients USING (paciente_fk)
GROUP BY 1
ORDER BY 2 DESC, 1
