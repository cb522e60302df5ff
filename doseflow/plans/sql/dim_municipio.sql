-- with union_ordered
SELECT DISTINCT ON (codigo) codigo, nome, uf_sigla FROM union_ordered ORDER BY side, ord
