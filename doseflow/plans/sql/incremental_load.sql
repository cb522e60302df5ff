-- with table_columns
-- with warehouse_cells as stored
-- with loaded_cells as loaded
WITH final AS (
    SELECT *, false AS is_new FROM stored
    UNION ALL SELECT *, true FROM loaded ANTI JOIN stored USING (tabela, row_key)
)
SELECT tabela,
       count(DISTINCT row_key) FILTER (NOT is_new) AS rows_before,
       count(DISTINCT row_key) FILTER (is_new) AS inserted,
       count(DISTINCT row_key) AS rows_after,
       count(row_key) - count(value) AS null_cells
FROM table_columns LEFT JOIN final USING (tabela, coluna)
GROUP BY ALL
