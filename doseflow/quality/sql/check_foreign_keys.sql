-- with foreign_keys
-- with warehouse_cells
SELECT link.tabela, link.coluna, link.parent,
       count(child.value) AS checked,
       count(child.value) FILTER (held.value IS NULL) AS orphans,
       count(DISTINCT child.value) FILTER (held.value IS NULL) AS missing_keys
FROM foreign_keys link
LEFT JOIN warehouse_cells child ON child.tabela = link.tabela AND child.coluna = link.coluna
LEFT JOIN warehouse_cells held
    ON held.tabela = link.parent AND held.is_key AND held.value = child.value
GROUP BY ALL
