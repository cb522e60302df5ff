-- with typed_feed
SELECT dia, sigla_uf_estabelecimento AS uf,
       count(*) AS records,
       count(DISTINCT codigo_documento) AS documents,
       count(*) FILTER (delay > 7) AS late_records
FROM typed_feed
GROUP BY ALL
