SELECT (row_number() OVER (ORDER BY count(*) DESC, facility.id))::INT AS pos,
       facility.id, nome_fantasia, place.nome AS municipio,
       count(*) AS doses,
       count(DISTINCT paciente_fk) AS patients,
       count(*) / sum(count(*)) OVER () AS share
FROM wh_aplicacao
JOIN wh_estabelecimento facility ON facility.id = estabelecimento_fk
LEFT JOIN wh_municipio place ON place.codigo = municipio_fk
GROUP BY facility.id, nome_fantasia, place.nome
ORDER BY pos
LIMIT 10
