-- with dated_doses
SELECT estabelecimento_fk,
       lag(dia) OVER (PARTITION BY estabelecimento_fk ORDER BY dia) AS last_active,
       dia AS next_active,
       (next_active - last_active - 1)::INT AS silent_days
FROM dated_doses
WHERE estabelecimento_fk IS NOT NULL AND dia IS NOT NULL
QUALIFY silent_days >= 14
