-- with banded_patients
SELECT vacina_fk, pct, count(*) AS doses,
       list(idade ORDER BY idade)[(count(*) * pct + 99) // 100] AS idade
FROM wh_aplicacao JOIN banded_patients USING (paciente_fk), unnest([10, 25, 50, 75, 90]) wanted(pct)
WHERE idade IS NOT NULL
GROUP BY vacina_fk, pct
