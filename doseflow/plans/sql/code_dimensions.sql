-- with offered_codes
SELECT DISTINCT ON (tabela, codigo) tabela, codigo, descricao
FROM offered_codes
WHERE codigo IS NOT NULL
ORDER BY ord
