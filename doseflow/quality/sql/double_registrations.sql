-- with dated_doses
SELECT paciente_fk, vacina_fk, dose_fk, dia,
       count(*) AS documents,
       min(id) AS first_id,
       count(DISTINCT estabelecimento_fk) AS facilities,
       count(DISTINCT sistema_origem_fk) AS systems
FROM dated_doses
WHERE paciente_fk IS NOT NULL AND vacina_fk IS NOT NULL AND dose_fk IS NOT NULL AND dia IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
