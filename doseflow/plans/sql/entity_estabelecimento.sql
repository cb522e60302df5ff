SELECT DISTINCT ON (id)
       codigo_cnes_estabelecimento AS id,
       nome_razao_social_estabelecimento AS razao_social,
       nome_fantasia_estalecimento AS nome_fantasia,
       codigo_municipio_estabelecimento AS municipio_fk,
       codigo_tipo_estabelecimento AS tipo_fk,
       codigo_natureza_estabelecimento AS natureza_fk
FROM dose_feed
WHERE id IS NOT NULL
ORDER BY ord
