-- with dated_doses
WITH given AS (
    SELECT paciente_fk, dia, vacina_fk, count(*) OVER (PARTITION BY vacina_fk)::DOUBLE AS own
    FROM dated_doses
    WHERE paciente_fk IS NOT NULL AND dia IS NOT NULL AND vacina_fk IS NOT NULL
    GROUP BY paciente_fk, dia, vacina_fk
)
SELECT a.vacina_fk AS vacina_a, b.vacina_fk AS vacina_b, count(*) AS visits,
       count(*) * (SELECT count(DISTINCT (paciente_fk, dia)) FROM given) / (a.own * b.own) AS lift
FROM given a JOIN given b USING (paciente_fk, dia)
WHERE a.vacina_fk < b.vacina_fk
GROUP BY a.vacina_fk, b.vacina_fk, a.own, b.own
