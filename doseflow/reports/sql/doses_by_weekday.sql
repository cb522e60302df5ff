-- with placed_doses
SELECT dia_semana, count(*) AS total_aplicacoes
FROM placed_doses
GROUP BY 1
ORDER BY 2 DESC, 1 NULLS LAST
