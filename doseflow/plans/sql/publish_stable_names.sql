-- with table_columns
-- with warehouse_cells as stored
-- with loaded_cells as loaded
WITH published AS (
    SELECT tabela, 'current/' || tabela || '.txt' AS address, tabela AS keyed_like
    FROM table_columns WHERE is_key
    UNION ALL SELECT 'dose_table', 'analysts/current/dose_table.txt', 'Aplicacao'
), keys AS (
    SELECT 1 AS stage, tabela AS keyed_like, row_key FROM stored WHERE is_key
    UNION ALL SELECT 2, tabela, row_key FROM loaded WHERE is_key
)
SELECT stage, tabela, address, count(row_key) AS row_count,
       min(row_key) AS lowest_key, max(row_key) AS highest_key
FROM (SELECT unnest([1, 2]) AS stage, * FROM published) LEFT JOIN keys USING (stage, keyed_like)
GROUP BY ALL
