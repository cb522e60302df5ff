-- with table_columns
-- with snapshot_feed as dose_feed
-- with loaded_cells
SELECT tabela, count(DISTINCT row_key) AS row_count, count(row_key) - count(value) AS null_cells
FROM table_columns LEFT JOIN loaded_cells USING (tabela, coluna)
GROUP BY ALL
