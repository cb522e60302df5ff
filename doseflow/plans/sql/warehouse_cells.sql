-- with table_columns
-- Every value of the wh_ tables as text, with its table and column.
WITH table_rows AS (
    SELECT tabela, to_json(t) AS cells FROM wh_codigo t
    WHERE tabela NOT IN ('UF', 'Municipio', 'Paciente', 'Estabelecimento', 'Vacina', 'Aplicacao')
    UNION ALL SELECT 'UF', to_json(t) FROM wh_uf t
    UNION ALL SELECT 'Municipio', to_json(t) FROM wh_municipio t
    UNION ALL SELECT 'Paciente', to_json(t) FROM wh_paciente t
    UNION ALL SELECT 'Estabelecimento', to_json(t) FROM wh_estabelecimento t
    UNION ALL SELECT 'Vacina', to_json(t) FROM wh_vacina t
    UNION ALL SELECT 'Aplicacao', to_json(t) FROM wh_aplicacao t
)
SELECT tabela, coluna, is_key, cells ->> coluna AS value,
       cells ->> (SELECT k.coluna FROM table_columns k WHERE k.tabela = c.tabela AND k.is_key)
           AS row_key
FROM table_rows JOIN table_columns c USING (tabela)
