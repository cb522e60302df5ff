-- with keep_first
-- with entity_vacina
SELECT codigo_vacina AS vacina_fk, codigo_vacina_fabricante AS fabricante_fk, count(*) AS doses,
       count(*) / sum(count(*)) OVER (PARTITION BY codigo_vacina) AS share,
       bool_and(codigo_vacina_fabricante IS NOT DISTINCT FROM vaccine.fabricante_fk) AS kept_by_load
FROM keep_first JOIN entity_vacina vaccine ON vaccine.id = codigo_vacina
GROUP BY codigo_vacina, codigo_vacina_fabricante
