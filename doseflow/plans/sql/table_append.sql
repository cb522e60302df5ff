-- with dim_uf
SELECT sigla, nome FROM wh_uf
UNION ALL
SELECT sigla, nome FROM dim_uf ANTI JOIN wh_uf USING (sigla)
