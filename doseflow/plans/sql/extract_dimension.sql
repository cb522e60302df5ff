SELECT DISTINCT ON (codigo) codigo_lote_vacina AS codigo, descricao_vacina_fabricante AS descricao
FROM dose_feed
WHERE codigo IS NOT NULL
ORDER BY ord
