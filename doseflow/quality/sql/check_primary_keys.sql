-- with table_columns
-- with warehouse_cells
-- with offered_codes
-- with offered_places
WITH offered AS (
    SELECT tabela, value, count(*) AS n
    FROM (
        SELECT tabela, codigo AS value FROM offered_codes
        UNION ALL SELECT 'UF', uf_sigla FROM offered_places
        UNION ALL SELECT 'Municipio', codigo FROM offered_places
        UNION ALL SELECT 'Paciente', codigo_paciente FROM dose_feed
        UNION ALL SELECT 'Estabelecimento', codigo_cnes_estabelecimento FROM dose_feed
        UNION ALL SELECT 'Vacina', codigo_vacina FROM dose_feed
        UNION ALL SELECT 'Aplicacao', codigo_documento FROM dose_feed
    )
    GROUP BY ALL
), held AS (SELECT tabela, value, count(*) AS copies FROM warehouse_cells WHERE is_key GROUP BY ALL)
SELECT t.tabela,
       coalesce(sum(n) FILTER (offered.value IS NULL), 0)::BIGINT AS null_keys,
       count(offered.value) FILTER (n > 1) AS repeated_keys,
       coalesce(sum(n - 1) FILTER (offered.value IS NOT NULL), 0)::BIGINT AS surplus_rows,
       count(held.value) AS already_stored,
       (SELECT count(*) FROM held h WHERE h.tabela = t.tabela AND copies > 1) AS stored_repeats
FROM table_columns t
LEFT JOIN offered ON offered.tabela = t.tabela
LEFT JOIN held ON held.tabela = t.tabela AND held.value = offered.value
WHERE is_key
GROUP BY t.tabela
