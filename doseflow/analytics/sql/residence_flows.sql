-- with placed_doses
-- with banded_patients
SELECT residencia_fk AS origem, municipio_fk AS destino,
       count(*) AS doses,
       count(DISTINCT paciente_fk) AS patients,
       count(*) / sum(count(*)) OVER (PARTITION BY residencia_fk) AS share,
       home.uf_sigla = dose.uf_sigla AS same_state
FROM placed_doses dose
JOIN banded_patients USING (paciente_fk)
JOIN wh_municipio home ON home.codigo = residencia_fk
GROUP BY residencia_fk, municipio_fk, home.uf_sigla, dose.uf_sigla
