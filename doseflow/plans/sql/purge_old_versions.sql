-- with table_columns
-- with warehouse_cells as stored
-- with snapshot_cells as from_files
-- with loaded_cells as from_feed
WITH kept AS (
    SELECT 1 AS stage, false AS is_current, * FROM stored
    UNION ALL SELECT unnest([1, 2]), unnest([true, false]), * FROM from_files
    UNION ALL SELECT unnest([2, 3]), true, * FROM from_feed
)
SELECT stage, tabela,
       count(*) FILTER (is_current) AS current_rows,
       CASE WHEN stage < 3 THEN count(*) FILTER (NOT is_current) END AS previous_rows,
       count(DISTINCT row_key) AS keys_on_disk
FROM (SELECT unnest([1, 2, 3]) AS stage, * FROM table_columns WHERE is_key)
LEFT JOIN kept USING (stage, tabela, coluna)
GROUP BY stage, tabela
