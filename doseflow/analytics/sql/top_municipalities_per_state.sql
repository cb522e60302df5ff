-- with placed_doses
SELECT uf_sigla, wh_uf.nome AS estado,
       (row_number() OVER (PARTITION BY uf_sigla ORDER BY count(*) DESC, municipio_fk))::INT AS pos,
       municipio_fk AS codigo, municipio AS nome,
       count(*) AS doses,
       count(*) / sum(count(*)) OVER (PARTITION BY uf_sigla) AS share
FROM placed_doses LEFT JOIN wh_uf ON sigla = uf_sigla
GROUP BY uf_sigla, wh_uf.nome, municipio_fk, municipio
QUALIFY pos <= 10
