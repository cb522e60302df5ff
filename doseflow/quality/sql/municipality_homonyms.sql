-- with join_facility_geo
SELECT codigo, nome, place.uf_sigla,
       count(*) OVER same_name AS namesakes,
       count(id) AS doses,
       count(id) / nullif(sum(count(id)) OVER same_name, 0) AS share
FROM wh_municipio place LEFT JOIN join_facility_geo ON municipio_fk = codigo
WHERE nome IS NOT NULL
GROUP BY codigo, nome, place.uf_sigla
WINDOW same_name AS (PARTITION BY nome)
QUALIFY namesakes > 1
