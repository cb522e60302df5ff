-- with placed_doses
SELECT ['estabelecimento', 'municipio', 'uf', 'total'][
           1 + grouping(uf_sigla) + grouping(municipio_fk) + grouping(estabelecimento_fk)] AS nivel,
       uf_sigla, municipio_fk, estabelecimento_fk,
       count(*) AS doses,
       count(DISTINCT paciente_fk) AS patients
FROM placed_doses
GROUP BY ROLLUP (uf_sigla, municipio_fk, estabelecimento_fk)
HAVING count(*) > 0
