-- with table_columns
-- with warehouse_cells
SELECT tabela, count(DISTINCT row_key) AS rows_before, 0::BIGINT AS rows_after
FROM table_columns LEFT JOIN warehouse_cells USING (tabela, coluna)
GROUP BY ALL
