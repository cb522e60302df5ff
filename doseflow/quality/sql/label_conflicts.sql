-- with offered_codes
SELECT tabela, codigo, descricao, count(*) AS records,
       row_number() OVER (PARTITION BY tabela, codigo ORDER BY min(ord)) = 1 AS kept
FROM offered_codes
WHERE codigo IS NOT NULL
GROUP BY tabela, codigo, descricao
QUALIFY count(*) OVER (PARTITION BY tabela, codigo) > 1
