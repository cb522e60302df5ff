-- Every record's two places. Side 0, the patient's, takes precedence.
SELECT codigo_municipio_paciente AS codigo, nome_municipio_paciente AS nome,
       sigla_uf_paciente AS uf_sigla, nome_uf_paciente AS uf_nome, 0 AS side, ord
FROM dose_feed
UNION ALL
SELECT codigo_municipio_estabelecimento, nome_municipio_estabelecimento,
       sigla_uf_estabelecimento, nome_uf_estabelecimento, 1, ord
FROM dose_feed
