-- with offered_places
SELECT DISTINCT ON (uf_sigla) uf_sigla AS sigla, uf_nome AS nome
FROM offered_places
WHERE uf_sigla IS NOT NULL
ORDER BY side, ord
