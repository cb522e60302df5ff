-- with exclude_sentinel
SELECT local_anatomico, count(*) AS total_aplicacoes
FROM exclude_sentinel
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 15
