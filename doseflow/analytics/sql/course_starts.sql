-- with dated_doses
-- The starting dose of each course, and the day of the next second dose.
SELECT DISTINCT ON (paciente_fk, vacina_fk)
       paciente_fk, vacina_fk, dia AS first_dose, estabelecimento_fk,
       (SELECT min(later.dia) FROM dated_doses later
        WHERE later.paciente_fk = opening.paciente_fk AND later.vacina_fk = opening.vacina_fk
          AND later.dose_fk = '2' AND later.dia > opening.dia) AS second_dose
FROM dated_doses opening
WHERE dose_fk = '1' AND dia IS NOT NULL AND paciente_fk IS NOT NULL AND vacina_fk IS NOT NULL
ORDER BY dia, id
