-- with table_columns
-- with warehouse_cells as stored
-- with loaded_cells as loaded
SELECT tabela,
       (SELECT count(*) FROM stored WHERE is_key AND tabela = t.tabela) AS rows_at_stop,
       (SELECT count(*) FROM loaded WHERE is_key AND tabela = t.tabela) AS rows_after,
       CASE WHEN tabela IN ('Paciente', 'Estabelecimento', 'Vacina', 'Aplicacao') THEN 2 ELSE 1 END
           AS attempt
FROM table_columns t
WHERE is_key
