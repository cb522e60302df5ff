-- with table_columns
-- with loaded_cells
SELECT tabela, coluna,
       count(row_key) AS row_count,
       count(value) AS filled,
       count(DISTINCT value) AS distinct_values,
       coalesce(sum(length(value)), 0)::BIGINT AS chars
FROM table_columns LEFT JOIN loaded_cells USING (tabela, coluna)
GROUP BY ALL
