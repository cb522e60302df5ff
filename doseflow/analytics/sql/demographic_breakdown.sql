-- with banded_patients
SELECT grouping(sexo) = 0 AS by_sexo,
       grouping(raca_cor_fk) = 0 AS by_raca,
       grouping(faixa_etaria) = 0 AS by_faixa,
       sexo, raca_cor_fk, faixa_etaria,
       count(*) AS doses,
       count(DISTINCT paciente_fk) AS patients
FROM wh_aplicacao JOIN banded_patients USING (paciente_fk)
GROUP BY CUBE (sexo, raca_cor_fk, faixa_etaria)
HAVING count(*) > 0
