-- with dated_doses
WITH gaps AS (
    SELECT paciente_fk, vacina_fk,
           (dia - lag(dia) OVER (PARTITION BY paciente_fk, vacina_fk ORDER BY dia))::INT AS gap
    FROM dated_doses
    WHERE paciente_fk IS NOT NULL AND vacina_fk IS NOT NULL
)
SELECT vacina_fk,
       count(*) AS intervals,
       count(DISTINCT paciente_fk) AS patients,
       min(gap) AS min_days,
       list(gap ORDER BY gap)[(count(*) * 50 + 99) // 100] AS median_days,
       list(gap ORDER BY gap)[(count(*) * 90 + 99) // 100] AS p90_days,
       max(gap) AS max_days
FROM gaps
WHERE gap > 0
GROUP BY vacina_fk
