-- with foreign_keys
-- with warehouse_cells as stored
-- with merged_cells as merged
-- with loaded_cells as loaded
WITH states AS (
    SELECT 0 AS write_no, * FROM stored
    UNION ALL SELECT 1, * FROM stored WHERE tabela <> 'Aplicacao'
    UNION ALL SELECT 1, * FROM merged WHERE tabela = 'Aplicacao'
    UNION ALL SELECT unnest([2, 3]), * FROM merged
    UNION ALL SELECT 3, * FROM loaded ANTI JOIN merged USING (tabela, row_key)
), orphans AS (
    SELECT child.write_no, child.tabela, child.coluna, child.row_key, child.value
    FROM states child
    JOIN foreign_keys link USING (tabela, coluna)
    ANTI JOIN states held
        ON held.write_no = child.write_no AND held.tabela = link.parent
        AND held.row_key = child.value
    WHERE child.value IS NOT NULL
), earlier AS (SELECT * REPLACE (write_no + 1 AS write_no) FROM orphans),
changes AS (
    SELECT *, 'introduced' AS change FROM (FROM orphans EXCEPT FROM earlier)
    UNION ALL SELECT *, 'resolved' FROM (FROM earlier EXCEPT FROM orphans)
    UNION ALL SELECT *, 'remaining' FROM orphans
)
SELECT write_no, tabela, coluna,
       count(*) FILTER (change = 'introduced') AS introduced,
       count(*) FILTER (change = 'resolved') AS resolved,
       count(*) FILTER (change = 'remaining') AS remaining
FROM (SELECT unnest([1, 2, 3]) AS write_no, tabela, coluna FROM foreign_keys)
LEFT JOIN changes USING (write_no, tabela, coluna)
GROUP BY ALL
