-- with placed_doses
SELECT uf_sigla, dia, count(*) AS doses,
       sum(count(*)) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS mean_7_days,
       (sum(count(*)) OVER by_day)::BIGINT AS doses_to_date
FROM placed_doses
WHERE dia IS NOT NULL
GROUP BY uf_sigla, dia
WINDOW by_day AS (PARTITION BY uf_sigla ORDER BY dia)
