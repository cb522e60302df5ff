-- with placed_doses
SELECT municipio, count(*) AS total_doses
FROM placed_doses
GROUP BY 1
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 10
