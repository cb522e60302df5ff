-- with dated_doses
SELECT patient.id, idade,
       count(dose.id) AS doses,
       count(DISTINCT vacina_fk) AS vaccines,
       max(dia) AS last_dose,
       coalesce(
           list({id: dose.id, dia: dia, vacina_fk: vacina_fk, dose_fk: dose_fk}
                ORDER BY dia NULLS LAST, dose.id) FILTER (dose.id IS NOT NULL),
           []) AS card
FROM wh_paciente patient LEFT JOIN dated_doses dose ON paciente_fk = patient.id
GROUP BY patient.id, idade
